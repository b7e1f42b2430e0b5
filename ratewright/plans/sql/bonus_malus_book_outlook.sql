WITH paths AS (
    SELECT idpol, list(bm_band ORDER BY claim_free_years) AS bands
    FROM bonus_malus_path
    GROUP BY ALL
), outlook AS (
    SELECT n::INT AS claim_free_years, coalesce(bands[n + 1], bands[-1]) AS bm_band,
           count(*) AS policy_count, sum(exposure) AS exposure
    FROM stage_policies p JOIN paths ON p.idpol IS NOT DISTINCT FROM paths.idpol, range(26) years(n)
    GROUP BY ALL
)
SELECT outlook.*, exposure * burning_cost_capped AS expected_losses
FROM outlook
LEFT JOIN (SELECT * FROM mart_by_bonus_malus WHERE accident_year = 2019) USING (bm_band)
