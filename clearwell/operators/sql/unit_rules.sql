SELECT from_unit, to_unit, multiplier::DOUBLE AS multiplier, divisor::DOUBLE AS divisor, any_case
FROM (VALUES
    ('ug/l', 'mg/l', 1, 1e3, true),
    ('ng/l', 'mg/l', 1, 1e6, true),
    ('pg/l', 'mg/l', 1, 1e9, true),
    ('g/l', 'mg/l', 1e3, 1, true),
    ('ppm', 'mg/l', 1, 1, true),
    ('FTU', 'NTU', 1, 1, true),
    ('ms/cm', 'uS/cm', 1e3, 1, true),
    ('no/ml', 'no/100ml', 1e2, 1, false),
    ('no/ul', 'no/100ml', 1e5, 1, false),
    ('no/10ul', 'no/100ml', 1e4, 1, false),
    ('g/kg, psu, ‰', 'ppt', 1, 1, true)
) AS rule (from_unit, to_unit, multiplier, divisor, any_case)
