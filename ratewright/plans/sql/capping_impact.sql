SELECT age_band, sum(exposure) AS earned_exposure,
       sum(policy_loss_raw) / sum(exposure) AS burning_cost_uncapped,
       sum(policy_loss_capped) / sum(exposure) AS burning_cost_capped,
       100 - 100 * sum(policy_loss_capped) / nullif(sum(policy_loss_raw), 0) AS reduction_pct
FROM banded_policies
GROUP BY ALL
