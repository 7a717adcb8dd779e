SELECT record_id, file_year, site, sample_type, sampled_at, standard.test, standard.result,
       standard.unit, season, source_year, easting, northing, outlier_flag
FROM project_raw_columns
JOIN drop_placeholder_coordinates USING (record_id)
JOIN parse_sample_times USING (record_id)
JOIN standardise_units AS standard USING (record_id)
JOIN flag_outliers USING (record_id)
WHERE standard.result IS NOT NULL
  AND record_id IN (SELECT record_id FROM drop_non_water_types)
  AND record_id IN (SELECT record_id FROM keep_water_types)
  AND record_id IN (SELECT record_id FROM drop_non_quantitative_rows)
