WITH margins AS (
    SELECT factor_name, factor_level, count(*) AS size FROM factor_levels GROUP BY ALL
), observed AS (
    SELECT a.factor_name AS factor_a, b.factor_name AS factor_b,
           a.factor_level AS level_a, b.factor_level AS level_b, count(*) AS together
    FROM factor_levels a
    JOIN factor_levels b ON a.idpol IS NOT DISTINCT FROM b.idpol AND a.factor_name < b.factor_name
    GROUP BY ALL
), terms AS (
    SELECT a.factor_name AS factor_a, b.factor_name AS factor_b,
           [a.factor_level] AS level_a, [b.factor_level] AS level_b, coalesce(together, 0) AS seen,
           a.size * b.size / (SELECT count(*) FROM stage_policies) AS expected
    FROM margins a
    JOIN margins b ON a.factor_name < b.factor_name
    LEFT JOIN observed o ON o.factor_a = a.factor_name AND o.factor_b = b.factor_name
        AND o.level_a IS NOT DISTINCT FROM a.factor_level
        AND o.level_b IS NOT DISTINCT FROM b.factor_level
), names AS (
    SELECT unnest(['age_band', 'area', 'bm_band', 'region', 'veh_age_band', 'veh_brand', 'veh_gas',
                   'veh_power']) AS name
)
SELECT a.name AS factor_a, b.name AS factor_b,
       count(DISTINCT level_a) AS levels_a, count(DISTINCT level_b) AS levels_b,
       coalesce(sum(pow(seen - expected, 2) / expected), 0) AS chi_square,
       sqrt(chi_square / nullif(sum(seen) * (least(levels_a, levels_b) - 1), 0)) AS cramers_v
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN terms t ON t.factor_a = a.name AND t.factor_b = b.name
GROUP BY 1, 2
