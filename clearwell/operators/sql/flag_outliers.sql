SELECT record_id, test, result, coalesce(result NOT BETWEEN low AND high, false) AS outlier_flag
FROM standardise_units LEFT JOIN plausible_ranges USING (test)
