-- Each late message once, as raw rows in order of arrival.
SELECT *, late_id AS record_id, row_number() OVER (ORDER BY received_at, late_id) AS place
FROM (SELECT DISTINCT * FROM late_measurements)
