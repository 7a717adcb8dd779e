SELECT test, sample_type, count(*) AS row_count, min(result) AS min_value, max(result) AS max_value
FROM final_rows WHERE outlier_flag GROUP BY ALL
