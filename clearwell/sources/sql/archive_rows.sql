-- The raw rows of the chosen files, with the one unknown column that the archive is known to have.
WITH records AS (
    SELECT file_year, line.line_id, map(
        [if(name = 'Result', 'result', name) FOR name IN header.fields],
        list_resize(
            [if(list_contains({{MISSING_TOKENS}}, text), NULL, text) FOR text IN line.fields],
            len(header.fields))) AS field
    FROM select_archive_files
    JOIN archive_fields AS header USING (file_name)
    JOIN archive_fields AS line USING (file_name)
    WHERE header.line_id IS NULL AND line.line_id IS NOT NULL AND NOT line.is_empty
)
SELECT line_id AS record_id, row_number() OVER (ORDER BY file_year, line_id) AS place, file_year,
       field['@id'] AS measurement_uri,
       field['sample.samplingPoint'] AS site_uri,
       field['sample.samplingPoint.notation'] AS site_code,
       field['sample.samplingPoint.label'] AS site_label,
       field['sample.sampleDateTime'] AS sample_time,
       field['determinand.label'] AS test_label,
       field['determinand.definition'] AS test_definition,
       field['determinand.notation'] AS test_code,
       field['resultQualifier.notation'] AS qualifier,
       field['result'] AS result_text,
       field['codedResultInterpretation.interpretation'] AS interpretation,
       field['determinand.unit.label'] AS unit_label,
       field['sample.sampledMaterialType.label'] AS material_label,
       field['sample.isComplianceSample'] AS is_compliance,
       field['sample.purpose.label'] AS purpose_label,
       field['sample.samplingPoint.easting'] AS easting_text,
       field['sample.samplingPoint.northing'] AS northing_text,
       field['lab_batch'] AS lab_batch
FROM records
