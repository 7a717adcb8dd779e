WITH points AS (
    SELECT site, sample_type, month(sampled_at) AS month, result AS y,
           cos(2 * pi() * dayofyear(sampled_at) / 365.25) AS c,
           sin(2 * pi() * dayofyear(sampled_at) / 365.25) AS s
    FROM analysis_readings WHERE test = 'Temperature of Water'
), slopes AS (
    SELECT site, sample_type, var_pop(c) * var_pop(s) - covar_pop(c, s) ^ 2 AS determinant,
           (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(c, s)) / determinant AS on_c,
           (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(c, s)) / determinant AS on_s,
           avg(y) - on_c * avg(c) - on_s * avg(s) AS level
    FROM points GROUP BY site, sample_type HAVING count(*) >= 12 AND count(DISTINCT month) >= 6
), fits AS (
    SELECT site, sample_type, level, on_c, on_s, count(*) AS row_count,
           sqrt(avg((y - level - on_c * c - on_s * s) ^ 2)) AS rmse
    FROM points JOIN slopes USING (site, sample_type) GROUP BY ALL
), months AS (
    SELECT *, 2 * pi() * dayofyear(make_date(2001, month_number, 15)) / 365.25 AS angle
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS month_number FROM fits)
)
SELECT site, sample_type, month_number,
       level + on_c * cos(angle) + on_s * sin(angle) AS expected_temperature, row_count, rmse
FROM months
