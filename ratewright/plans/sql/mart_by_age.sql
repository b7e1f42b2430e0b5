SELECT * EXCLUDE (mart, segment, veh_age_band, bm_band, relativity_in_year)
FROM mart_figures
WHERE mart = 'mart_by_age'
