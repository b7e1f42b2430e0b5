SELECT accident_year, age_band, veh_age_band, burning_cost_capped AS cell_bc,
       (2 * peer_cents + peers) // (2 * peers) / 100 AS age_band_avg_bc,
       (2000 * cents * peers + peer_cents) // (2 * peer_cents) / 1000 AS ratio_to_band_avg,
       policy_count, earned_exposure AS earned_exposure_py
FROM (
    SELECT *, round(burning_cost_capped * 100)::BIGINT AS cents,
           sum(cents) OVER band AS peer_cents, count(*) OVER band AS peers
    FROM mart_heatmap
    WINDOW band AS (PARTITION BY accident_year, age_band)
)
WHERE 2 * cents * peers > 3 * peer_cents
