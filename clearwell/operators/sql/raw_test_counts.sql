SELECT test, count(*) AS raw_count FROM project_raw_columns WHERE test IS NOT NULL GROUP BY test
