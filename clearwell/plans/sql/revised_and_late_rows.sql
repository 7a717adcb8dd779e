WITH together AS (
    SELECT * FROM revised_rows
    UNION ALL BY NAME
    SELECT * REPLACE (place + (SELECT count(*) FROM measurements) AS place) FROM late_rows
)
SELECT * REPLACE (place AS record_id) FROM together
