SELECT record_id, test, result, unit FROM converted_rows
