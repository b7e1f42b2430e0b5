-- The policy feed records that can be applied, with their values cleaned.
SELECT idpol, claimnb AS claim_nb, exposure, vehpower AS veh_power, vehage AS veh_age,
       drivage AS driv_age, bonusmalus AS bonus_malus, trim(vehbrand, ' ') AS veh_brand,
       vehgas AS veh_gas, area, density, coalesce(region_canonical, trim(region, ' ')) AS region,
       accident_year, changed_at, record_id, delivered_on, change_type = 'cancel' AS cancelled
FROM policy_feed
JOIN id_years USING (idpol)
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
WHERE change_type = 'cancel'
    OR change_type = 'upsert' AND drivage BETWEEN 18 AND 100 AND exposure > 0 AND exposure <= 1
