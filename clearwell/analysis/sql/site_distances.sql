-- The distance between every two registered sites that have a real position, up to 5 km.
WITH located AS (
    SELECT * FROM sampling_points
    WHERE easting IS NOT NULL AND northing IS NOT NULL
      AND NOT (easting = 500000 AND northing BETWEEN 1 AND 8)
)
SELECT a.site_code, b.site_code AS other_code, b.site_kind AS other_kind,
       sqrt((a.easting::DOUBLE - b.easting) ^ 2 + (a.northing::DOUBLE - b.northing) ^ 2) AS distance
FROM located AS a
JOIN located AS b ON b.easting BETWEEN a.easting::BIGINT - 5000 AND a.easting::BIGINT + 5000
WHERE distance <= 5000
