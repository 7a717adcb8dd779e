SELECT site, sample_type, sampled_at, test, result, unit, season, source_year, outlier_flag,
       latitude, longitude
FROM final_rows
