-- In a group with an infinite result, only row_count is defined.
WITH exact AS (
    SELECT sample_type, test, count(*) AS row_count, avg(result) AS mean, median(result) AS median,
           CASE WHEN bool_or(isinf(result)) AND count(*) > 1 THEN 'NaN'::DOUBLE
                ELSE stddev_samp(result) FILTER (isfinite(result)) END AS std
    FROM final_rows GROUP BY sample_type, test
)
SELECT sample_type, test, row_count,
       round_even(round(COLUMNS(['mean', 'median', 'std']) * 1e8) / 1e4, 0) / 1e4
FROM exact
