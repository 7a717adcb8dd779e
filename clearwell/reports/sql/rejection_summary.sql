WITH fates AS (
    SELECT raw.file_year, reason, count(*) AS row_count
    FROM raw_rows AS raw LEFT JOIN quarantine_rejected_rows USING (record_id)
    GROUP BY ALL
)
SELECT *, round_even(1000 * row_count / sum(row_count) OVER (PARTITION BY file_year), 0) / 10 AS pct
FROM fates QUALIFY reason IS NOT NULL
