SELECT region, veh_brand, veh_power, age_band, veh_age_band, bm_band,
       sum(cents) / 100 AS capped_losses, row_number() OVER ranking AS loss_rank,
       sum(sum(cents)) OVER ranking / nullif(sum(sum(cents)) OVER (), 0) AS cumulative_share,
       5 * sum(sum(cents)) OVER ranking <= 4 * sum(sum(cents)) OVER () AS core
FROM banded_policies
GROUP BY 1, 2, 3, 4, 5, 6
WINDOW ranking AS (
    ORDER BY sum(cents) DESC, region, veh_brand, veh_power, age_band, veh_age_band, bm_band
)
