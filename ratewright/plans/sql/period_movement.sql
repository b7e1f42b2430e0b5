SELECT age_band,
       a.earned_exposure AS exposure_2017_py, a.burning_cost_capped AS bc_2017,
       a.relativity AS relativity_2017,
       b.earned_exposure AS exposure_2019_py, b.burning_cost_capped AS bc_2019,
       b.relativity AS relativity_2019,
       round(bc_2019 - bc_2017, 2) AS bc_change_eur,
       round((100 * bc_change_eur / nullif(bc_2017, 0))::DECIMAL(28, 9), 1)::DOUBLE
           AS bc_change_pct,
       CASE WHEN round(5 * abs(bc_change_eur), 2) <= bc_2017 THEN 'within tolerance'
            WHEN bc_change_eur > 0 THEN 'rate increase indicated'
            ELSE 'rate reduction opportunity' END AS pricing_action
FROM mart_by_age a
JOIN mart_by_age b USING (age_band)
WHERE (a.accident_year, b.accident_year) = (2017, 2019)
