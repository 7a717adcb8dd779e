WITH visits AS (
    SELECT DISTINCT ON (site_code, sampled_at) site_code, sampled_at, site, easting, northing
    FROM analysis_readings
    WHERE site_code IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
    ORDER BY record_id
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY sampled_at)
        - row_number() OVER (PARTITION BY site_code, site, easting, northing ORDER BY sampled_at)
        AS island
    FROM visits
)
SELECT site_code, min(sampled_at) AS valid_from,
       lead(min(sampled_at)) OVER (PARTITION BY site_code ORDER BY min(sampled_at)) AS valid_to,
       site, easting, northing, count(*) AS visit_count
FROM islands GROUP BY site_code, site, easting, northing, island
