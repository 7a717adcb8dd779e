WITH lines AS (SELECT *, try(decode(line_bytes)) IS NULL AS is_invalid FROM archive_bytes)
SELECT file_name,
       if(bool_or(is_invalid), 'windows-1252', 'utf-8') AS encoding,
       bool_or(line_id IS NULL AND bytes[1:3] = [239, 187, 191]) AS has_bom,
       count(*) FILTER (is_invalid) AS invalid_lines,
       count(*) FILTER (list_max(bytes) > 127) AS non_ascii_lines
FROM lines
GROUP BY file_name
