WITH sums AS (
    SELECT accident_year, a.age_band, v.veh_age_band, count(*) AS policy_count,
           sum(round(exposure * 1e9)::HUGEINT) AS e,
           coalesce(sum(round(policy_loss_capped * 100)::HUGEINT), 0) AS l
    FROM policy_feed_upsert
    LEFT JOIN policy_losses USING (idpol)
    JOIN band_labels a ON a.value = driv_age
    JOIN band_labels v ON v.value = greatest(least(veh_age, 101), -1)
    GROUP BY ALL
)
SELECT * EXCLUDE (e, l), (e + 50000000) // 100000000 / 10 AS earned_exposure,
       ((l + 50) // 100)::DOUBLE AS total_capped_losses,
       (2000000000 * l + e) // (2 * e) / 100 AS burning_cost_capped,
       (2000 * l * sum(e) OVER () + e * sum(l) OVER ()) // nullif(2 * e * sum(l) OVER (), 0) / 1000
           AS relativity
FROM sums
