SELECT * EXCLUDE (mart, segment, age_band, veh_age_band, relativity_in_year)
FROM mart_figures
WHERE mart = 'mart_by_bonus_malus'
