SELECT * EXCLUDE (age_band, veh_age_band, bm_band, relativity_in_year) FROM mart_figures
