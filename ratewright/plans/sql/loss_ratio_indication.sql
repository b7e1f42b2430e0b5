WITH sums AS (
    SELECT age_band, bm_band, sum(earned_premium) AS earned_premium,
           sum(policy_loss_capped) AS capped_losses,
           coalesce(sum(policy_loss_capped) * (
               SELECT sum(policy_loss_raw) / nullif(sum(policy_loss_capped), 0) FROM policy_base
           ), 0) AS loaded_losses
    FROM banded_policies p
    JOIN rate_policies r ON p.idpol IS NOT DISTINCT FROM r.idpol
    GROUP BY 1, 2
)
SELECT *, loaded_losses / nullif(earned_premium, 0) AS loss_ratio,
       loss_ratio / 0.7 - 1 AS indicated_change, loss_ratio > 0.7 AS above_target
FROM sums
