-- The iterative method of the Ordnance Survey guide, where the Spark job uses closed forms.
WITH RECURSIVE points AS (
    SELECT DISTINCT easting, northing, 6377563.396::DOUBLE AS a, 6356256.909::DOUBLE AS b,
           0.9996012717::DOUBLE AS f, radians(49) AS lat0,
           (a - b) / (a + b) AS n, 1 - b * b / (a * a) AS e2
    FROM parse_numbers
    WHERE isfinite(easting) AND isfinite(northing)
), footpoints AS (
    SELECT *, 0 AS step, lat0 AS lat FROM points
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, lat + (northing + 100000 - b * f * (
        (1 + n + 5 / 4 * n ^ 2 + 5 / 4 * n ^ 3) * (lat - lat0)
        - (3 * n + 3 * n ^ 2 + 21 / 8 * n ^ 3) * sin(lat - lat0) * cos(lat + lat0)
        + 15 / 8 * (n ^ 2 + n ^ 3) * sin(2 * (lat - lat0)) * cos(2 * (lat + lat0))
        - 35 / 24 * n ^ 3 * sin(3 * (lat - lat0)) * cos(3 * (lat + lat0)))) / (a * f) AS lat)
    FROM footpoints WHERE step < 6
), airy AS (
    SELECT easting, northing, a, e2, easting - 400000 AS d, tan(lat) AS t,
           a * f / sqrt(1 - e2 * sin(lat) ^ 2) AS nu,
           a * f * (1 - e2) / (1 - e2 * sin(lat) ^ 2) ^ 1.5 AS rho,
           nu / rho - 1 AS eta2,
           lat - t / (2 * rho * nu) * d ^ 2
               + t / (24 * rho * nu ^ 3) * (5 + 3 * t ^ 2 + eta2 - 9 * t ^ 2 * eta2) * d ^ 4
               - t / (720 * rho * nu ^ 5) * (61 + 90 * t ^ 2 + 45 * t ^ 4) * d ^ 6 AS phi,
           radians(-2) + (d / nu - (nu / rho + 2 * t ^ 2) / 6 * (d / nu) ^ 3
               + (5 + 28 * t ^ 2 + 24 * t ^ 4) / 120 * (d / nu) ^ 5
               - (61 + 662 * t ^ 2 + 1320 * t ^ 4 + 720 * t ^ 6) / 5040 * (d / nu) ^ 7
           ) / cos(lat) AS lam
    FROM footpoints WHERE step = 6
), cartesian AS (
    SELECT easting, northing, a / sqrt(1 - e2 * sin(phi) ^ 2) AS r,
           r * cos(phi) * cos(lam) AS x, r * cos(phi) * sin(lam) AS y, r * (1 - e2) * sin(phi) AS z,
           radians(0.150 / 3600) AS rx, radians(0.247 / 3600) AS ry, radians(0.842 / 3600) AS rz,
           1 - 20.489e-6 AS s
    FROM airy
), shifted AS (
    SELECT easting, northing,
           446.448 + s * x - rz * y + ry * z AS x2,
           -125.157 + rz * x + s * y - rx * z AS y2,
           542.060 - ry * x + rx * y + s * z AS z2,
           sqrt(x2 ^ 2 + y2 ^ 2) AS p, 1 - (6356752.314245 / 6378137) ^ 2 AS e2
    FROM cartesian
), latitudes AS (
    SELECT *, 0 AS step, atan2(z2, p * (1 - e2)) AS lat FROM shifted
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        atan2(z2 + e2 * 6378137 / sqrt(1 - e2 * sin(lat) ^ 2) * sin(lat), p) AS lat)
    FROM latitudes WHERE step < 4
)
SELECT easting, northing, degrees(lat) AS latitude, degrees(atan2(y2, x2)) AS longitude
FROM latitudes WHERE step = 4
