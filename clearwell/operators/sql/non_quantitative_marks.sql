SELECT record_id, test, unit,
       coalesce(list_contains(
           {{NON_QUANTITATIVE_UNITS}},
           lower(regexp_replace(unit, '^[[:space:]\x85\pZ]+|[[:space:]\x85\pZ]+$', '', 'g'))
       ), false) AS by_unit,
       coalesce(list_bool_or(
           [contains(lower(test), lower(fragment)) FOR fragment IN {{ADMINISTRATIVE_FRAGMENTS}}]
       ), false) AS by_test
FROM project_raw_columns
