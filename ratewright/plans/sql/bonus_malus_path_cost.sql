SELECT p.*, burning_cost_capped, earned_exposure AS band_exposure_py, relativity,
       round(burning_cost_capped - max(burning_cost_capped) FILTER (claim_free_years = 0)
           OVER (PARTITION BY idpol), 2) AS bc_vs_entry_eur
FROM bonus_malus_path p
LEFT JOIN (SELECT * FROM mart_by_bonus_malus WHERE accident_year = 2019) USING (bm_band)
