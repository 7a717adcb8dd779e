-- In a group with an infinite result, only row_count is defined.
WITH exact AS (
    SELECT test, unit, count(*) AS row_count, min(result) AS min_value, max(result) AS max_value,
           avg(result) AS mean, median(result) AS median,
           CASE WHEN bool_or(isinf(result)) AND count(*) > 1 THEN 'NaN'::DOUBLE
                ELSE stddev_samp(result) FILTER (isfinite(result)) END AS std,
           quantile_cont(result, 0.1) AS p10, quantile_cont(result, 0.25) AS p25,
           quantile_cont(result, 0.75) AS p75, quantile_cont(result, 0.9) AS p90
    FROM final_rows WHERE unit IS NOT NULL GROUP BY test, unit
)
SELECT test, unit, row_count,
       round_even(round(COLUMNS(* EXCLUDE (test, unit, row_count)) * 1e8) / 1e4, 0) / 1e4
FROM exact
