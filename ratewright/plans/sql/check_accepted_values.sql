SELECT veh_gas, count(*) AS n_records
FROM stage_policies
WHERE veh_gas NOT IN ('Regular', 'Diesel')
GROUP BY ALL
