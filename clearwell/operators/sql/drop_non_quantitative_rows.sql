SELECT record_id, test, unit FROM non_quantitative_marks WHERE NOT by_unit AND NOT by_test
