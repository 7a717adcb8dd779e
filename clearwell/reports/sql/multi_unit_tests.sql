SELECT test, string_agg(DISTINCT unit, ', ' ORDER BY unit) AS units,
       count(DISTINCT unit) AS unit_count,
       (row_number() OVER (ORDER BY count(DISTINCT unit) DESC, test))::INTEGER AS position
FROM final_rows GROUP BY test HAVING count(DISTINCT unit) > 1
