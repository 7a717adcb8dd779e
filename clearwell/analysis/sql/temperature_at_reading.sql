SELECT reading.record_id, reading.test, reading.result,
       arg_max(water.result, water.sampled_at) AS temperature,
       max(water.sampled_at) AS temperature_at
FROM analysis_readings AS reading
LEFT JOIN analysis_readings AS water
  ON water.test = 'Temperature of Water'
 AND water.site = reading.site AND water.sample_type = reading.sample_type
 AND water.sampled_at BETWEEN reading.sampled_at - INTERVAL 72 HOUR AND reading.sampled_at
WHERE list_contains({{PANEL_TESTS}}, reading.test) AND reading.test != 'Temperature of Water'
GROUP BY ALL
