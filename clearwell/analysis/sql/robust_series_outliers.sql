WITH centred AS (
    SELECT *, median(result) OVER series AS series_median
    FROM analysis_readings WINDOW series AS (PARTITION BY site, sample_type, test)
    QUALIFY count(*) OVER series >= 10
), spread AS (
    SELECT record_id, test, result, series_median,
           median(abs(result - series_median)) OVER (PARTITION BY site, sample_type, test)
               AS series_mad
    FROM centred
)
SELECT *, 0.6745 * (result - series_median) / series_mad AS score
FROM spread WHERE series_mad > 1e-9 * abs(series_median) AND abs(score) > 3.5
