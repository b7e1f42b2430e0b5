WITH years AS (
    SELECT age_band, bm_band, accident_year, sum(policy_loss_capped) / sum(exposure) AS cost,
           sum(exposure) / sum(sum(exposure)) OVER (PARTITION BY accident_year) AS part
    FROM banded_policies
    WHERE accident_year <> 2018
    GROUP BY 1, 2, 3
)
SELECT age_band, bm_band,
       sum(if(accident_year = 2017, part, 0)) AS share_2017,
       sum(if(accident_year = 2019, part, 0)) AS share_2019,
       arg_min(cost, accident_year) AS bc_2017, arg_max(cost, accident_year) AS bc_2019,
       (share_2019 - share_2017) * bc_2017 AS mix_effect,
       share_2019 * (bc_2019 - bc_2017) AS cost_effect
FROM years
GROUP BY 1, 2
