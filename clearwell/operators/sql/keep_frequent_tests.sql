SELECT record_id, test, raw_count
FROM project_raw_columns JOIN raw_test_counts USING (test)
WHERE raw_count >= 50
