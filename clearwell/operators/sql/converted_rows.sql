-- Each row in standard units, with the rule that converted it.
WITH respelled AS (
    SELECT record_id, result,
           replace(test, 'Conductivity at 20C', 'Conductivity at 20 C') AS test,
           regexp_replace(
               translate(
                   regexp_replace(unit, '^[[:space:]\x85\pZ]+|[[:space:]\x85\pZ]+$', '', 'g'),
                   'µμ', 'uu'),
               'US/CM|Us/cm|us/cm', 'uS/cm', 'g') AS unit
    FROM project_raw_columns JOIN parse_numbers USING (record_id)
), spellings AS (
    SELECT *, unnest(string_split(lower(from_unit), ', ')) AS spelling FROM unit_rules
)
SELECT record_id, test, from_unit,
       result * coalesce(multiplier, 1) / coalesce(divisor, 1) AS result,
       coalesce(to_unit, if(unit = 'ntu', 'NTU', unit)) AS unit
FROM respelled LEFT JOIN spellings ON lower(unit) = spelling AND (any_case OR unit = spelling)
