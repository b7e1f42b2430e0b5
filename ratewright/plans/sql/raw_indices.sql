-- Rounded raw figures by bonus-malus band and by heatmap cell. Casting shows true halves as such.
SELECT age_band, veh_age_band, bm_band, policy_count,
       round(e, 1)::DOUBLE AS earned_exposure, round(l)::DOUBLE AS total_capped_losses,
       round((l / nullif(e, 0))::DECIMAL(28, 9), 2)::DOUBLE AS burning_cost_capped,
       round((100 * l / nullif(e, 0) / nullif(sum(l) OVER book / nullif(sum(e) OVER book, 0), 0))
           ::DECIMAL(28, 9), 1)::DOUBLE AS cost_index
FROM (
    SELECT age_band, veh_age_band, bm_band, count(*) AS policy_count,
           sum(years) AS e, coalesce(sum(capped_loss), 0) AS l
    FROM raw_rows_with_losses
    GROUP BY GROUPING SETS (bm_band, (age_band, veh_age_band))
)
WINDOW book AS (PARTITION BY bm_band IS NULL)
