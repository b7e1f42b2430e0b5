SELECT idpol, claimnb AS claim_nb, exposure, vehpower AS veh_power, vehage AS veh_age,
       drivage AS driv_age, bonusmalus AS bonus_malus, trim(vehbrand, ' ') AS veh_brand,
       vehgas AS veh_gas, area, density, region
FROM raw_policies
