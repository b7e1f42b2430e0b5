SELECT p.idpol, claimnb AS claim_nb, exposure, vehpower AS veh_power, vehage AS veh_age,
       drivage AS driv_age, bonusmalus AS bonus_malus, trim(vehbrand, ' ') AS veh_brand,
       vehgas AS veh_gas, area, density, coalesce(region_canonical, trim(region, ' ')) AS region,
       accident_year
FROM dedup_by_key p
JOIN id_years y ON p.idpol IS NOT DISTINCT FROM y.idpol
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
WHERE drivage BETWEEN 18 AND 100 AND exposure > 0 AND exposure <= 1
