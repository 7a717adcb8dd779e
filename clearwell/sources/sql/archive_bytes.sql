-- Every line of every listed file, with its bytes as numbers. A header has no line_id.
SELECT *, [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(line_bytes), '..')] AS bytes
FROM (
    SELECT file_name, NULL AS line_id, header_bytes AS line_bytes FROM archive_files
    UNION ALL
    SELECT file_name, line_id, line_bytes FROM archive_lines JOIN archive_files USING (file_name)
)
