SELECT test, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    ('Temperature of Water', -5, 45),
    ('pH', 1, 14),
    ('Conductivity at 25 C', 0, 80000),
    ('Conductivity at 20 C', 0, 80000),
    ('Salinity : In Situ', 0, 50),
    ('Solids, Suspended at 105 C', 0, 50000),
    ('Oxygen, Dissolved, % Saturation', 0, 250),
    ('Oxygen, Dissolved as O2', 0, 25),
    ('Ammoniacal Nitrogen as N', 0, 1000),
    ('Turbidity', 0, 10000)
) AS bounds (test, low, high)
