-- Exact sums for every non-null value of each numeric factor.
SELECT factor_name, value, count(*) AS policy_count,
       sum(nanoyears) AS nanoyears, sum(cents) AS cents
FROM (
    SELECT unnest(['driv_age', 'veh_age', 'bonus_malus', 'density', 'veh_power']) AS factor_name,
           unnest([driv_age, veh_age, bonus_malus, density, veh_power]) AS value, nanoyears, cents
    FROM banded_policies
)
WHERE value IS NOT NULL
GROUP BY ALL
