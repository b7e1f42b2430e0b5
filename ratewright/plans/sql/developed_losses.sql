WITH factors AS (
    SELECT a.dev_quarter AS age,
           coalesce(sum(b.incurred_capped) / nullif(sum(a.incurred_capped), 0), 1) AS factor
    FROM claim_development_triangle a
    JOIN claim_development_triangle b
        ON a.loss_quarter = b.loss_quarter AND b.dev_quarter = a.dev_quarter + 1
    GROUP BY ALL
), diagonal AS (
    SELECT loss_quarter, max(dev_quarter) AS latest_dev,
           arg_max(incurred_capped, dev_quarter) AS latest_incurred
    FROM claim_development_triangle
    GROUP BY ALL
)
SELECT diagonal.*, coalesce(product(factor), 1) AS to_ultimate,
       latest_incurred * to_ultimate AS ultimate_losses
FROM diagonal
LEFT JOIN factors ON age >= latest_dev
GROUP BY 1, 2, 3
