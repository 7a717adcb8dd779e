-- Moving a reading from the later part to the earlier one changes U by its balance against all.
WITH balances AS (
    SELECT site, sample_type, test, own.sampled_at, count(*) AS row_count,
           sum(sign(other.result - own.result)) AS balance
    FROM analysis_readings AS own JOIN analysis_readings AS other USING (site, sample_type, test)
    GROUP BY ALL HAVING count(*) >= 20
), splits AS (
    SELECT site, sample_type, test, row_count, lead(sampled_at) OVER series AS changed_at,
           (sum(balance) OVER series)::BIGINT AS statistic
    FROM balances WINDOW series AS (PARTITION BY site, sample_type, test ORDER BY sampled_at)
)
SELECT DISTINCT ON (site, sample_type, test) *,
       2 * exp(-6 * statistic ^ 2 / (row_count ^ 3 + row_count ^ 2)) < 0.05 AS is_significant
FROM splits WHERE changed_at IS NOT NULL ORDER BY abs(statistic) DESC, changed_at
