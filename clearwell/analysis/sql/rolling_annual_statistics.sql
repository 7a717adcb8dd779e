SELECT record_id, count(*) OVER last_year AS window_count,
       avg(result) OVER last_year AS window_mean, max(result) OVER last_year AS window_max,
       (epoch_us(sampled_at) - lag(epoch_us(sampled_at)) OVER series) / 86400e6
           AS days_since_previous
FROM analysis_readings
WINDOW series AS (PARTITION BY site, sample_type, test ORDER BY epoch_us(sampled_at)),
       last_year AS (series RANGE BETWEEN 365 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
