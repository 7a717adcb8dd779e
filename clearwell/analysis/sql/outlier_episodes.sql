WITH runs AS (
    SELECT *, count(*) FILTER (NOT outlier_flag) OVER series AS run,
           lead(sampled_at) OVER series AS next_at
    FROM final_rows
    WHERE site IS NOT NULL AND sampled_at IS NOT NULL
    WINDOW series AS (PARTITION BY site, sample_type, test ORDER BY sampled_at)
)
SELECT site, sample_type, test, min(sampled_at) AS started_at, max(sampled_at) AS ended_at,
       count(*) AS row_count, min(result) AS min_value, max(result) AS max_value,
       last(next_at ORDER BY sampled_at) AS recovered_at
FROM runs WHERE outlier_flag GROUP BY site, sample_type, test, run
