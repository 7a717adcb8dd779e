WITH slots AS (
    SELECT test, unnest(['Winter', 'Spring', 'Summer', 'Autumn']) AS season,
           unnest([1, 2, 3, 4]) AS season_position
    FROM (SELECT DISTINCT test FROM final_rows)
)
SELECT season, season_position, test, count(result) AS row_count,
       round_even(round(avg(result) * 1e8) / 1e4, 0) / 1e4 AS mean,
       round_even(round(median(result) * 1e8) / 1e4, 0) / 1e4 AS median
FROM slots LEFT JOIN final_rows USING (test, season)
GROUP BY ALL
