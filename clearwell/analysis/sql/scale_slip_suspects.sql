WITH centred AS (
    SELECT *, log10(result) - median(log10(result)) OVER series AS decades
    FROM analysis_readings WHERE result > 0
    WINDOW series AS (PARTITION BY site, sample_type, test)
    QUALIFY count(*) OVER series >= 10
), spread AS (
    SELECT *, median(abs(decades)) OVER (PARTITION BY site, sample_type, test) / 0.6745 AS sigma
    FROM centred
)
SELECT record_id, test, result, round(decades)::INTEGER AS power_of_ten,
       result / 10 ^ power_of_ten AS likely_result
FROM spread
WHERE power_of_ten != 0 AND abs(decades) > 6 * sigma
  AND abs(decades - power_of_ten) <= 3 * sigma + 1e-9
  AND coalesce(qualifier, '') NOT IN ('<', '>')
