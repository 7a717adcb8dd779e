SELECT site.site_code, first(other_code ORDER BY distance, other_code) AS river_site_code,
       min(distance) AS distance_m, count(other_code) AS candidate_count
FROM sampling_points AS site
LEFT JOIN site_distances AS pair ON pair.site_code = site.site_code AND other_kind = 'river'
WHERE site_kind IN ('sewage', 'trade', 'mine', 'landfill')
GROUP BY ALL
