SELECT test, source_year, unit, count(*) AS row_count,
       count(*) FILTER (qualifier = '<') AS below_count,
       count(*) FILTER (qualifier = '>') AS above_count,
       avg(result) AS mean_reported,
       avg(result * if(qualifier = '<', 0.5, 1)) AS mean_half_limit,
       avg(result * if(qualifier = '<', 0, 1)) AS mean_zero_limit,
       max(result) FILTER (qualifier = '<') AS highest_limit
FROM analysis_readings GROUP BY ALL
