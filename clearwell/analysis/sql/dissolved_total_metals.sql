SELECT total.test AS element, sample_type, count(*) AS pair_count,
       median(dissolved.result / total.result) AS median_fraction,
       count(*) FILTER (dissolved.result / total.result > 1.000000001) AS exceeding_count
FROM analysis_readings AS total
JOIN analysis_readings AS dissolved USING (site, sample_type, sampled_at, unit)
WHERE list_contains({{PANEL_ELEMENTS}}, total.test) AND dissolved.test = total.test || ', Dissolved'
  AND total.result > 0 AND dissolved.result >= 0
GROUP BY ALL
