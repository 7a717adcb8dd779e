SELECT source_year, count(*) AS row_count FROM final_rows GROUP BY source_year
