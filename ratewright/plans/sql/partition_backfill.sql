SELECT * EXCLUDE (age_band, veh_age_band, bm_band, relativity, relativity_in_year),
       relativity_in_year AS relativity, if(accident_year = 2017, 1, 2) AS run_no
FROM mart_figures
WHERE (SELECT bool_and(passed) FROM quality_gate)
