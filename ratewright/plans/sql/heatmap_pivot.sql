SELECT age_band, costs['1_0-1'] AS veh_0_1, costs['2_2-5'] AS veh_2_5, costs['3_6-10'] AS veh_6_10,
       costs['4_11-15'] AS veh_11_15, costs['5_16+'] AS veh_16_plus
FROM (
    SELECT age_band, map_from_entries(list((veh_age_band, burning_cost_capped))) AS costs
    FROM mart_heatmap
    WHERE accident_year = 2019
    GROUP BY ALL
)
