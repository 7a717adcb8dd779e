WITH months AS (
    SELECT site, sample_type, test, date_trunc('month', sampled_at)::DATE AS month_start,
           count(*) AS row_count, avg(result) AS mean
    FROM analysis_readings GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('month', month_start, lead(month_start) OVER series) AS span,
           lead(mean) OVER series AS next_mean
    FROM months WINDOW series AS (PARTITION BY site, sample_type, test ORDER BY month_start)
)
SELECT *, false AS is_filled FROM months
UNION ALL
SELECT site, sample_type, test, (month_start + to_months(step))::DATE, 0,
       (mean * (span - step) + next_mean * step) / span, true
FROM gaps JOIN (VALUES (1), (2)) AS steps (step) ON step < span AND span <= 3
