SELECT report, position, 'full' AS mode, row_count
FROM (VALUES
    ('Test_Statistics', 1, (SELECT count(*) FROM test_statistics)),
    ('Type_Test_Stats', 2, (SELECT count(*) FROM type_test_statistics)),
    ('Seasonal_Stats', 3, (SELECT count(*) FROM seasonal_statistics)),
    ('Coverage', 4, (SELECT count(*) FROM coverage_summary)),
    ('Outliers', 5, (SELECT count(*) FROM outlier_summary)),
    ('Rows_Per_Year', 6, (SELECT count(*) FROM rows_per_year)),
    ('Multi_Unit_Tests', 7, (SELECT count(*) FROM multi_unit_tests))
) AS tables (report, position, row_count)
WHERE report != 'Outliers' OR row_count > 0
