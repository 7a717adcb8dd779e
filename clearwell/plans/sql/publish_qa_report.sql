SELECT report, position, 'full' AS mode, row_count
FROM (VALUES
    ('qa_overview', 1, (SELECT count(*) FROM qa_overview)),
    ('qa_checks', 2, (SELECT count(*) FROM qa_checks)),
    ('unit_conversion_report', 3, (SELECT count(*) FROM unit_conversion_report)),
    ('top_types', 4, (SELECT count(*) FROM top_types)),
    ('top_tests', 5, (SELECT count(*) FROM top_tests)),
    ('top_units', 6, (SELECT count(*) FROM top_units)),
    ('unit_consistency_check', 7, (SELECT count(*) FROM unit_consistency_check))
) AS tables (report, position, row_count)
