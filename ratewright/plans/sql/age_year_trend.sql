SELECT age_band, accident_year, sum(earned_exposure) AS earned_exposure,
       sum(total_capped_losses) AS total_capped_losses,
       sum(total_capped_losses) / nullif(sum(earned_exposure), 0) AS burning_cost
FROM mart_heatmap
GROUP BY ALL
