WITH samples AS (
    SELECT site, sample_type, sampled_at, map(list(test), list(result)) AS has
    FROM analysis_readings
    WHERE coalesce(qualifier, '') NOT IN ('<', '>')
      AND unit = CASE test WHEN 'Temperature of Water' THEN 'cel'
                           WHEN 'Oxygen, Dissolved, % Saturation' THEN '%'
                           WHEN 'Salinity : In Situ' THEN 'ppt' ELSE 'mg/l' END
    GROUP BY ALL
), sides AS (
    SELECT *, 'charge_balance' AS relation,
           has['Calcium'] / 20.04 + has['Magnesium'] / 12.15 + has['Sodium'] / 22.99
               + has['Potassium'] / 39.10 AS measured,
           has['Chloride'] / 35.45 + has['Sulphate as SO4'] / 48.03
               + has['Alkalinity to pH 4.5 as CaCO3'] / 50.04
               + coalesce(has['Nitrate as N'], 0) / 14.01 AS expected
    FROM samples
    UNION ALL
    SELECT *, 'hardness', has['Hardness, Total as CaCO3'],
           2.497 * has['Calcium'] + 4.118 * has['Magnesium']
    FROM samples
    UNION ALL
    SELECT *, 'oxidised_nitrogen', has['Nitrogen, Total Oxidised as N'],
           has['Nitrate as N'] + has['Nitrite as N']
    FROM samples
    UNION ALL
    SELECT * EXCLUDE t, 'oxygen_saturation', has['Oxygen, Dissolved as O2'],
           has['Oxygen, Dissolved, % Saturation'] / 100 * exp(
               -139.34411 + 1.575701e5 / t - 6.642308e7 / t ^ 2 + 1.2438e10 / t ^ 3
               - 8.621949e11 / t ^ 4
               - coalesce(has['Salinity : In Situ'], 0) * (0.017674 - 10.754 / t + 2140.7 / t ^ 2))
    FROM (SELECT *, has['Temperature of Water'] + 273.15 AS t FROM samples)
)
SELECT * EXCLUDE has,
       if(measured = expected, 0, 2 * (measured - expected) / (abs(measured) + abs(expected)))
           AS gap,
       round(abs(gap), 9) <= if(relation = 'charge_balance', 0.2, 0.1) AS is_consistent
FROM sides WHERE measured IS NOT NULL AND expected IS NOT NULL
