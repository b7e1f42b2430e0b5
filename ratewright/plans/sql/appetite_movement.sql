WITH costs AS (
    SELECT region, age_band, accident_year, sum(policy_loss_capped) / sum(exposure) AS cost
    FROM banded_policies
    GROUP BY ALL
), moves AS (
    SELECT region, age_band, a.cost AS bc_2017, b.cost AS bc_2019,
           b.cost / nullif(a.cost, 0) - 1 AS relative_change, coalesce(threshold, 0.2) AS threshold
    FROM costs a
    JOIN costs b USING (region, age_band)
    LEFT JOIN rate_appetite USING (region, age_band)
    WHERE (a.accident_year, b.accident_year) = (2017, 2019)
)
SELECT *, CASE WHEN abs(bc_2019 - bc_2017) <= (threshold + 1e-13) * bc_2017 THEN 'within tolerance'
               WHEN bc_2019 > bc_2017 THEN 'rate increase indicated'
               ELSE 'rate reduction opportunity' END AS pricing_action
FROM moves
