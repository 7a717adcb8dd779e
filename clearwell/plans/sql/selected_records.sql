-- The records whose test a build keeps.
SELECT record_id FROM keep_frequent_tests
