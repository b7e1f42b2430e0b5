SELECT factor_name, first(band ORDER BY cost DESC, band) AS highest_band, max(cost) AS highest_bc,
       first(band ORDER BY cost, band) AS lowest_band, min(cost) AS lowest_bc,
       max(cost) / nullif(min(cost), 0) AS spread
FROM (
    SELECT CASE mart WHEN 'mart_by_age' THEN 'age_band' WHEN 'mart_heatmap' THEN 'veh_age_band'
                ELSE 'bm_band' END AS factor_name,
           coalesce(bm_band, veh_age_band, age_band) AS band,
           sum(total_capped_losses) / round(sum(earned_exposure), 1) AS cost
    FROM mart_figures
    GROUP BY ALL
    HAVING sum(earned_exposure) > 0
)
GROUP BY ALL
