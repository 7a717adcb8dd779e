SELECT record_id, latitude, longitude
FROM parse_numbers LEFT JOIN grid_to_wgs84 USING (easting, northing)
