WITH labelled AS (
    SELECT coalesce(area_name, 'unknown') AS area_name,
           coalesce(test_group, 'unknown') AS test_group, source_year, site, outlier_flag
    FROM final_rows
    LEFT JOIN sampling_points USING (site_code)
    LEFT JOIN determinands USING (test_code)
)
SELECT (3 - grouping(area_name) - grouping(test_group) - grouping(source_year))::INTEGER AS depth,
       area_name, test_group, source_year, count(*) AS row_count,
       count(*) FILTER (outlier_flag) AS flagged_count, count(DISTINCT site) AS site_count
FROM labelled GROUP BY ROLLUP (area_name, test_group, source_year) HAVING count(*) > 0
