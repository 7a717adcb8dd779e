SELECT record_id, easting, northing FROM parse_numbers WHERE NOT is_placeholder
