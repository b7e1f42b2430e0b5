SELECT idpol, product(coalesce(multiplier, 1)) AS annual_premium,
       annual_premium * max(exposure) AS earned_premium, (7 - count(multiplier))::INT AS defaulted
FROM (
    SELECT idpol, exposure, factor_name, factor_level
    FROM factor_levels
    WHERE factor_name NOT IN ('veh_power', 'veh_brand')
    UNION ALL SELECT idpol, exposure, 'base', 'all' FROM stage_policies
)
LEFT JOIN tariff_factors USING (factor_name, factor_level)
GROUP BY 1
