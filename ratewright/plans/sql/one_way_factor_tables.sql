SELECT factor_name, factor_level, count(*) AS policy_count, sum(exposure) AS earned_exposure,
       sum(claim_count)::BIGINT AS claim_count, sum(claim_count) / sum(exposure) AS frequency,
       sum(policy_loss_capped) / nullif(sum(claim_count), 0) AS severity,
       sum(policy_loss_capped) / sum(exposure) AS burning_cost,
       burning_cost / (SELECT nullif(sum(policy_loss_capped), 0) / sum(exposure) FROM policy_base)
           AS relativity
FROM factor_levels
GROUP BY 1, 2
