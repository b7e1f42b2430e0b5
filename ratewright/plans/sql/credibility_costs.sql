SELECT *, credibility * own_bc + (1 - credibility) * parent_bc AS blended_bc
FROM (
    SELECT region, age_band, veh_age_band, count(*) AS policy_count,
           sum(policy_loss_capped) / sum(exposure) AS own_bc,
           sum(sum(policy_loss_capped)) OVER parent / sum(sum(exposure)) OVER parent AS parent_bc,
           least(sqrt(count(*) / 500), 1) AS credibility
    FROM banded_policies
    GROUP BY 1, 2, 3
    WINDOW parent AS (PARTITION BY age_band, veh_age_band)
)
