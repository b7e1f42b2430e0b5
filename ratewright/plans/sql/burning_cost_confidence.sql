SELECT age_band, veh_age_band, count(*) AS policy_count, max(cost) AS burning_cost,
       sqrt(count(*) / nullif(count(*) - 1, 0) * sum(pow(policy_loss_capped - cost * exposure, 2)))
           / sum(exposure) AS std_error,
       burning_cost - 1.96 * std_error AS ci_low, burning_cost + 1.96 * std_error AS ci_high
FROM (
    SELECT *, sum(policy_loss_capped) OVER cell / sum(exposure) OVER cell AS cost
    FROM banded_policies
    WINDOW cell AS (PARTITION BY age_band, veh_age_band)
)
GROUP BY 1, 2
