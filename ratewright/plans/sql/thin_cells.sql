SELECT grain, segment, count(*) AS policy_count,
       count(*) / (SELECT count(*) FROM stage_policies) AS share_of_book,
       count(*) < if(grain = 'bonus_malus', 3000, 500) AS thin
FROM (
    SELECT unnest(['age_x_vehicle', 'bonus_malus']) AS grain,
           unnest([age_band || '|' || veh_age_band, bm_band]) AS segment
    FROM banded_policies
)
GROUP BY 1, 2
