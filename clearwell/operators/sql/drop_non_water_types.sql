SELECT record_id, sample_type
FROM project_raw_columns
WHERE sample_type IS NULL OR NOT regexp_matches(
    sample_type,
    array_to_string({{NON_WATER_FRAGMENTS}}, '|')
        || '|(' || array_to_string({{NON_WATER_WORD_ENDINGS}}, '|') || ')([^\pL\pN_]|$)',
    'i')
