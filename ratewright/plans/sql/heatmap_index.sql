SELECT * EXCLUDE (bm_band) RENAME (cost_index AS relativity) FROM raw_indices WHERE bm_band IS NULL
