WITH sites AS (
    SELECT (floor(easting / 10000) * 10000)::INTEGER AS square_easting,
           (floor(northing / 10000) * 10000)::INTEGER AS square_northing,
           test, unit, site, count(*) AS readings, median(result) AS level, max(result) AS highest
    FROM analysis_readings
    WHERE easting BETWEEN 0 AND 700000 AND northing BETWEEN 0 AND 1300000
    GROUP BY ALL
)
SELECT square_easting, square_northing, test, unit, sum(readings)::BIGINT AS row_count,
       count(*) AS site_count, median(level) AS typical_value, max(highest) AS max_value
FROM sites GROUP BY ALL
