SELECT sum(total_capped_losses) / nullif(sum(earned_exposure), 0) AS portfolio_burning_cost,
       sum(earned_exposure) AS total_exposure,
       first(age_band ORDER BY burning_cost_capped DESC, age_band) AS highest_risk_band,
       max(relativity) - min(relativity) AS relativity_spread
FROM mart_by_age
WHERE accident_year = 2019
