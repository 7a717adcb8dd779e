SELECT DISTINCT ON (site, sample_type, sampled_at, test) *
FROM clean_measurements
ORDER BY file_year, record_id
