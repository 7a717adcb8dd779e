-- The rows that pass every filter, numbered within their key.
SELECT cleaned.*, place, site_code, test_code, qualifier,
       row_number() OVER (PARTITION BY site, sample_type, sampled_at, test ORDER BY place) AS copy
FROM clean_measurements AS cleaned JOIN raw_rows USING (record_id)
WHERE record_id IN (SELECT record_id FROM selected_records)
