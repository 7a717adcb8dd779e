WITH together AS (
    SELECT *, row_number() OVER (ORDER BY file_year, record_id) AS place FROM measurements
    UNION ALL BY NAME
    SELECT * REPLACE (place + (SELECT count(*) FROM measurements) AS place) FROM late_rows
)
SELECT * REPLACE (place AS record_id) FROM together
