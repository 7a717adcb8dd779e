WITH RECURSIVE links AS (
    SELECT site_code, other_code FROM site_distances WHERE distance <= 50
    UNION
    SELECT a.site_code, b.site_code
    FROM sampling_points AS a JOIN sampling_points AS b USING (site_label)
), reached AS (
    SELECT site_code, site_code AS member FROM sampling_points
    UNION
    SELECT reached.site_code, other_code FROM reached JOIN links ON links.site_code = member
)
SELECT site_code, min(member) AS group_code, count(*) AS group_size FROM reached GROUP BY site_code
