SELECT record_id, file_year,
       CASE WHEN is_placeholder THEN 'placeholder_coordinates'
            WHEN record_id NOT IN (SELECT record_id FROM drop_non_water_types) THEN 'non_water_type'
            WHEN record_id NOT IN (SELECT record_id FROM keep_water_types) THEN 'unlisted_type'
            WHEN by_unit THEN 'non_quantitative_unit'
            WHEN by_test THEN 'administrative_test'
            WHEN record_id NOT IN (SELECT record_id FROM keep_frequent_tests) THEN 'rare_test'
            WHEN result IS NULL THEN 'missing_result' END AS reason,
       material_label, test_definition, unit_label, result_text
FROM raw_rows JOIN parse_numbers USING (record_id) JOIN non_quantitative_marks USING (record_id)
WHERE record_id NOT IN (SELECT record_id FROM ranked_copies)
