SELECT lost.record_id, lost.file_year, lost.test, lost.result, lost.unit,
       kept.record_id AS kept_record_id, kept.file_year AS kept_file_year,
       kept.result AS kept_result, kept.unit AS kept_unit,
       CASE WHEN lost.unit IS DISTINCT FROM kept.unit THEN 'unit'
            WHEN isinf(lost.result) OR isinf(kept.result)
                THEN if(lost.result = kept.result, 'none', 'result')
            WHEN abs(lost.result - kept.result) > 1e-9 * least(abs(lost.result), abs(kept.result))
                THEN 'result'
            ELSE 'none' END AS conflict
FROM ranked_copies AS lost
JOIN ranked_copies AS kept
  ON lost.site IS NOT DISTINCT FROM kept.site AND lost.sample_type = kept.sample_type
 AND lost.sampled_at IS NOT DISTINCT FROM kept.sampled_at AND lost.test = kept.test
WHERE lost.copy > 1 AND kept.copy = 1
