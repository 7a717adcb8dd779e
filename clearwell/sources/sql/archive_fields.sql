-- Every line decoded and split. The long string lists Windows-1252 from byte 128 to byte 159.
WITH decoded AS (
    SELECT file_name, line_id, CASE WHEN encoding = 'utf-8' THEN try(decode(line_bytes))
        ELSE array_to_string([
            if(byte BETWEEN 128 AND 159, '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[byte - 127], chr(byte))
            FOR byte IN bytes], '') END AS whole
    FROM archive_bytes JOIN detect_file_encodings USING (file_name)
), trimmed AS (
    SELECT file_name, line_id, regexp_replace(
        if(line_id IS NULL, regexp_replace(whole, '^(\x{FEFF}|\xEF\xBB\xBF)', ''), whole),
        '\r$', '') AS text
    FROM decoded
)
SELECT file_name, line_id, coalesce(text, '') = '' AS is_empty,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM trimmed
