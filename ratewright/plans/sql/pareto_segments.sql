SELECT loss_rank, age_band, veh_age_band, segment_losses AS segment_losses_eur,
       round((100 * segment_losses / overall)::DECIMAL(28, 11), 2)::DOUBLE AS pct_of_total,
       round((100 * so_far / overall)::DECIMAL(28, 11), 1)::DOUBLE AS cumulative_pct,
       burning_cost_capped,
       if(5 * so_far > 4 * overall, 'tail (>80%)', 'core (in 80%)') AS pareto_group
FROM (
    SELECT *, count(*) OVER ranking AS loss_rank, sum(segment_losses) OVER ranking AS so_far,
           nullif(sum(segment_losses) OVER (), 0) AS overall
    FROM segment_totals
    WINDOW ranking AS (ORDER BY segment_losses DESC, age_band, veh_age_band)
)
