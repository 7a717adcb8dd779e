SELECT record_id, result FROM parse_numbers WHERE result IS NOT NULL
