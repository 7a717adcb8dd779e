SELECT year::INTEGER AS file_year, file_name,
       count(*) OVER (PARTITION BY year) AS candidate_count,
       (SELECT count(*) FROM archive_lines AS line WHERE line.file_name = file.file_name)
           AS line_count
FROM archive_files AS file
JOIN range(2000, 2026) AS years (year) ON file_name LIKE year || '%.csv'
QUALIFY row_number() OVER (PARTITION BY year ORDER BY file_name != year || '.csv', file_name) = 1
