WITH headers AS (
    SELECT file_name, len(fields)::INTEGER AS column_count,
           [if(name = 'Result', 'result', name) FOR name IN fields] AS names,
           ['determinand.definition', 'determinand.unit.label', 'result', 'sample.sampleDateTime',
            'sample.sampledMaterialType.label', 'sample.samplingPoint.label'] AS required,
           ['sample.samplingPoint.easting', 'sample.samplingPoint.northing'] AS grid,
           ['@id', 'codedResultInterpretation.interpretation', 'determinand.label',
            'determinand.notation', 'resultQualifier.notation', 'sample.isComplianceSample',
            'sample.purpose.label', 'sample.samplingPoint', 'sample.samplingPoint.notation']
               AS metadata
    FROM archive_fields WHERE line_id IS NULL
)
SELECT headers.file_name, column_count,
       coalesce(array_to_string(
           [name FOR name IN required IF NOT list_contains(names, name)],
           ', '), '') AS missing_required,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN names IF NOT list_contains(required || grid || metadata, name)])),
           ', '), '') AS unknown_columns,
       list_has_all(names, grid) AS has_grid,
       count(*) FILTER (NOT is_empty) AS records,
       count(*) FILTER (is_empty) AS empty_lines,
       count(*) FILTER (NOT is_empty AND len(fields) < column_count) AS short_lines,
       count(*) FILTER (NOT is_empty AND len(fields) > column_count) AS long_lines
FROM headers
LEFT JOIN archive_fields AS line ON line.file_name = headers.file_name AND line_id IS NOT NULL
GROUP BY ALL
