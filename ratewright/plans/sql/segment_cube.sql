SELECT grouping(accident_year, region, age_band, veh_age_band, bm_band)::INT AS pooled,
       accident_year, region, age_band, veh_age_band, bm_band, count(*) AS policy_count,
       sum(exposure) AS earned_exposure, sum(policy_loss_capped) AS capped_losses,
       capped_losses / earned_exposure AS burning_cost
FROM banded_policies
GROUP BY CUBE (accident_year, region, age_band, veh_age_band, bm_band)
HAVING count(*) > 0
