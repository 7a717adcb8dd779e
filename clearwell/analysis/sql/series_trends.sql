WITH years AS (
    SELECT site, sample_type, test, source_year, median(result) AS level
    FROM analysis_readings GROUP BY ALL
), pairs AS (
    SELECT site, sample_type, test, a.source_year AS earlier, b.source_year AS later,
           if(abs(b.level - a.level) <= 1e-9 * greatest(abs(a.level), abs(b.level)),
              0, b.level - a.level) AS rise
    FROM years AS a JOIN years AS b USING (site, sample_type, test)
    WHERE a.source_year < b.source_year
)
SELECT site, sample_type, test, (count(DISTINCT later) + 1)::INTEGER AS year_count,
       min(earlier) AS first_year, max(later) AS last_year,
       median(rise / (later - earlier)) AS slope_per_year, sum(sign(rise))::BIGINT AS kendall_s
FROM pairs GROUP BY ALL HAVING year_count >= 5
