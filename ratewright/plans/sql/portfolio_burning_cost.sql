SELECT *, total_losses / nullif(total_exposure, 0) AS burning_cost_per_year
FROM (
    SELECT (SELECT round(sum(amount), 2) FROM finite_claims) AS total_losses,
           (SELECT round(sum(exposure), 9) FROM raw_policies WHERE isfinite(exposure))
               AS total_exposure
)
