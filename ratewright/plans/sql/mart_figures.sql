-- The rows of all three marts. In whole numbers, a / b with halves up is (2a + b) // 2b.
WITH sums AS (
    SELECT CASE WHEN bm_band IS NOT NULL THEN 'mart_by_bonus_malus'
                WHEN veh_age_band IS NOT NULL THEN 'mart_heatmap' ELSE 'mart_by_age' END AS mart,
           accident_year, age_band, veh_age_band, bm_band,
           count(*) AS policy_count, sum(nanoyears) AS e, sum(cents) AS l
    FROM banded_policies
    GROUP BY accident_year, GROUPING SETS (age_band, bm_band, (age_band, veh_age_band))
)
SELECT mart, accident_year, concat_ws('|', age_band, veh_age_band, bm_band) AS segment,
       age_band, veh_age_band, bm_band, policy_count,
       (e + 50000000) // 100000000 / 10 AS earned_exposure,
       ((l + 50) // 100)::DOUBLE AS total_capped_losses,
       (2000000000 * l + e) // (2 * e) / 100 AS burning_cost_capped,
       (2000 * l * sum(e) OVER book + e * sum(l) OVER book)
           // nullif(2 * e * sum(l) OVER book, 0) / 1000 AS relativity,
       (2000 * l * sum(e) OVER own_year + e * sum(l) OVER own_year)
           // nullif(2 * e * sum(l) OVER own_year, 0) / 1000 AS relativity_in_year
FROM sums
WINDOW book AS (PARTITION BY mart), own_year AS (PARTITION BY mart, accident_year)
