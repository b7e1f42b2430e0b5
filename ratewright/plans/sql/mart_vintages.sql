-- Each night's book is built afresh. In whole numbers, a / b with halves up is (2a + b) // 2b.
WITH RECURSIVE nights AS (
    SELECT delivered_on AS night, row_number() OVER (ORDER BY delivered_on) AS night_no
    FROM policy_feed
    GROUP BY 1
), claims AS (
    SELECT night, idpol, claimamount
    FROM claim_feed JOIN nights ON received_at < timezone('UTC', (night + 1)::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY night, claim_id ORDER BY valued_at DESC, record_id DESC) = 1
    UNION ALL SELECT night, idpol, claimamount FROM raw_claims, nights
), losses AS (
    SELECT night, idpol, sum(round(least(claimamount, 16793.70) * 100)::HUGEINT) AS cents
    FROM claims
    WHERE isfinite(claimamount) AND claimamount > 0
    GROUP BY ALL
), books AS (
    SELECT night, accident_year, a.age_band, v.veh_age_band, b.bm_band, bonus_malus,
           round(exposure * 1e9)::HUGEINT AS nanoyears, coalesce(cents, 0) AS cents
    FROM (
        SELECT * FROM policy_versions JOIN nights ON (delivered_on > night) IS NOT TRUE
        QUALIFY NOT cancelled AND row_number() OVER (
            PARTITION BY night, idpol ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
    )
    LEFT JOIN losses USING (night, idpol)
    JOIN band_labels a ON a.value = driv_age
    JOIN band_labels v ON v.value = greatest(least(veh_age, 101), -1)
    JOIN band_labels b ON b.value = greatest(least(bonus_malus, 101), -1)
), sums AS (
    SELECT night, accident_year, concat_ws('|', age_band, veh_age_band, bm_band) AS segment,
           CASE WHEN bm_band IS NOT NULL THEN 'mart_by_bonus_malus'
                WHEN veh_age_band IS NOT NULL THEN 'mart_heatmap' ELSE 'mart_by_age' END AS mart,
           count(*) AS policy_count, sum(nanoyears) AS e, sum(cents) AS l,
           (e + 50000000) // 100000000 AS tenths
    FROM books
    GROUP BY night, accident_year, GROUPING SETS (age_band, bm_band, (age_band, veh_age_band))
), sound_nights AS (
    SELECT night, sum(n) AS size
    FROM (SELECT night, count(*) n, count(bonus_malus) known FROM books GROUP BY 1, accident_year)
    SEMI JOIN (
        SELECT night FROM sums GROUP BY 1
        HAVING abs(sum(tenths) FILTER (mart = 'mart_by_age')
            - sum(tenths) FILTER (mart = 'mart_by_bonus_malus')) <= 10
    ) USING (night)
    GROUP BY 1
    HAVING 20 * sum(n - known) <= size
        AND 2 * max(n) * count(*) <= 3 * size AND 2 * min(n) * count(*) >= size
), gates (night_no, passed, baseline) AS (
    SELECT 0::BIGINT, false, 0::HUGEINT
    UNION ALL
    SELECT n.night_no, size >= baseline * 9 // 10, if(size >= baseline * 9 // 10, size, baseline)
    FROM gates g
    JOIN nights n ON n.night_no = g.night_no + 1
    LEFT JOIN sound_nights USING (night)
)
SELECT night AS data_vintage, mart, accident_year, segment, policy_count,
       tenths / 10 AS earned_exposure, ((l + 50) // 100)::DOUBLE AS total_capped_losses,
       (2000000000 * l + e) // (2 * e) / 100 AS burning_cost_capped,
       (2000 * l * sum(e) OVER book + e * sum(l) OVER book)
           // nullif(2 * e * sum(l) OVER book, 0) / 1000 AS relativity
FROM sums
JOIN nights USING (night)
JOIN gates USING (night_no)
WHERE passed
WINDOW book AS (PARTITION BY night, mart)
