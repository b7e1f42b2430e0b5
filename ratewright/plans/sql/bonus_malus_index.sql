SELECT * EXCLUDE (age_band, veh_age_band) RENAME (cost_index AS burning_cost_index)
FROM raw_indices
WHERE bm_band IS NOT NULL
