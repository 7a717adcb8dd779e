WITH texts AS (
    SELECT record_id, result_text AS result, easting_text AS easting, northing_text AS northing
    FROM project_raw_columns
), numbers AS (
    SELECT record_id, TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE record_id),
        '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)))[[:space:]]*$',
        1) AS DOUBLE)
    FROM texts
)
SELECT *,
       coalesce(easting = 500000 AND northing IN (1, 2, 3, 4, 5, 6, 7, 8), false) AS is_placeholder
FROM numbers
