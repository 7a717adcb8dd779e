SELECT record_id, sample_type
FROM project_raw_columns
WHERE list_contains({{WATER_TYPES}}, sample_type)
