SELECT age_band, veh_age_band, sum(total_capped_losses) AS segment_losses,
       round(sum(earned_exposure), 1) AS segment_exposure,
       round((segment_losses / nullif(segment_exposure, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS burning_cost_capped
FROM mart_heatmap
GROUP BY 1, 2
