WITH issues AS (
    SELECT CASE WHEN listed.site_code IS NULL THEN 'unknown_site'
                WHEN listed.site_label != raw.site_label THEN 'site_label_differs' END AS issue,
           raw.site_code AS code, file_year
    FROM measurements AS raw LEFT JOIN sampling_points AS listed ON listed.site_code = raw.site_code
    UNION ALL
    SELECT CASE WHEN listed.test_code IS NULL THEN 'unknown_test'
                WHEN listed.test_definition != raw.test_definition THEN 'test_name_differs' END,
           raw.test_code, file_year
    FROM measurements AS raw LEFT JOIN determinands AS listed ON listed.test_code = raw.test_code
)
SELECT issue, code, count(*) AS row_count, min(file_year) AS first_file_year,
       max(file_year) AS last_file_year
FROM issues WHERE issue IS NOT NULL GROUP BY ALL
