WITH parts AS (
    SELECT record_id, file_year, regexp_extract(
        sample_time,
        '^[[:space:]]*(\d{4}-\d\d-\d\d)'
            || '(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?'
            || '(?:Z|[+-]\d\d:\d\d)?)?[[:space:]]*$',
        ['day', 'clock', 'seconds', 'fraction']) AS part
    FROM project_raw_columns
), timed AS (
    SELECT record_id, file_year, CASE WHEN part.day >= '0001' THEN TRY_CAST(
        part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
            || coalesce(nullif(part.seconds, ''), ':00') || part.fraction AS TIMESTAMP)
        END AS sampled_at
    FROM parts
)
SELECT record_id, sampled_at,
       CASE WHEN month(sampled_at) IN (12, 1, 2) THEN 'Winter'
            WHEN month(sampled_at) IN (3, 4, 5) THEN 'Spring'
            WHEN month(sampled_at) IN (6, 7, 8) THEN 'Summer'
            WHEN month(sampled_at) IN (9, 10, 11) THEN 'Autumn' END AS season,
       coalesce(year(sampled_at), file_year)::BIGINT AS source_year
FROM timed
