WITH RECURSIVE passes AS (
    SELECT test, sample_type, count(*) AS row_count, list(result) AS kept, 0 AS rounds
    FROM analysis_readings GROUP BY test, sample_type HAVING count(*) >= 30
    UNION ALL
    SELECT test, sample_type, row_count, near, rounds + 1
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= 3 * std] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
    )
    WHERE rounds < 10 AND std > 1e-9 * abs(mean) AND len(near) < len(kept)
)
SELECT test, sample_type, row_count, len(kept) AS kept_count, rounds, list_avg(kept) AS mean,
       mean - 3 * list_stddev_samp(kept) AS low, mean + 3 * list_stddev_samp(kept) AS high
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY test, sample_type)
