WITH cells AS (
    SELECT record_id, file_year, column_name,
           if(list_contains({{MISSING_TOKENS}}, stored), NULL, stored) AS text
    FROM measurements
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (record_id, file_year))))
)
SELECT file_year, column_name, count(*) AS row_count, count(*) - count(text) AS missing_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INTEGER AS max_length,
       count(text) FILTER (CASE column_name
           WHEN 'result_text' THEN result IS NULL
           WHEN 'easting_text' THEN easting IS NULL
           WHEN 'northing_text' THEN northing IS NULL
           WHEN 'sample_time' THEN sampled_at IS NULL END) AS unparsable_count
FROM cells JOIN parse_numbers USING (record_id) JOIN parse_sample_times USING (record_id)
GROUP BY file_year, column_name
