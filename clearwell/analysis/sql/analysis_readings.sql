WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY test, unit) AS unit_rows
    FROM final_rows
    WHERE NOT outlier_flag AND isfinite(result)
      AND site IS NOT NULL AND sampled_at IS NOT NULL AND unit IS NOT NULL
)
SELECT record_id, if(list_contains({{MISSING_TOKENS}}, site_code), NULL, site_code) AS site_code,
       site, sample_type, sampled_at, test, result, unit,
       if(list_contains({{MISSING_TOKENS}}, qualifier), NULL, qualifier) AS qualifier,
       source_year, easting, northing
FROM usable
QUALIFY rank() OVER (PARTITION BY test ORDER BY unit_rows DESC, unit) = 1
