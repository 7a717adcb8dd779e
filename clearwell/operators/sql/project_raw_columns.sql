WITH named AS (
    SELECT record_id, file_year, site_label AS site, material_label AS sample_type, sample_time,
           test_definition AS test, result_text, unit_label AS unit, easting_text, northing_text
    FROM raw_rows
)
SELECT record_id, file_year,
       CASE WHEN NOT list_contains({{MISSING_TOKENS}}, COLUMNS(* EXCLUDE (record_id, file_year)))
            THEN COLUMNS(* EXCLUDE (record_id, file_year)) END
FROM named
