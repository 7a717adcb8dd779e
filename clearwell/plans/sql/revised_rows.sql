WITH latest AS (
    SELECT DISTINCT ON (record_id) *
    FROM result_revisions
    WHERE change_kind IN ('amend', 'withdraw')
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT original.* REPLACE (
           if(change_kind = 'amend', latest.result_text, original.result_text) AS result_text,
           if(change_kind = 'amend', latest.unit_label, original.unit_label) AS unit_label),
       row_number() OVER (ORDER BY file_year, record_id) AS place
FROM measurements AS original LEFT JOIN latest USING (record_id)
WHERE change_kind IS DISTINCT FROM 'withdraw'
