WITH scaled AS (
    SELECT site, sample_type, sampled_at, test,
           CASE WHEN test IN ('pH', 'Temperature of Water') THEN result
                WHEN result > 0 THEN log10(result) END AS value
    FROM analysis_readings WHERE list_contains({{PANEL_TESTS}}, test) AND value IS NOT NULL
)
SELECT sample_type, a.test AS test_a, b.test AS test_b, count(*) AS pair_count,
       CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM scaled AS a JOIN scaled AS b USING (site, sample_type, sampled_at)
WHERE a.test < b.test GROUP BY ALL HAVING count(*) >= 30
