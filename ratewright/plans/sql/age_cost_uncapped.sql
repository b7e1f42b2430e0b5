SELECT age_band[3:] AS age_band, count(*) AS policy_count, sum(years)::DOUBLE AS earned_exposure,
       coalesce(sum(loss), 0)::DOUBLE AS total_losses,
       total_losses / nullif(earned_exposure, 0) AS burning_cost
FROM raw_rows_with_losses
GROUP BY 1
