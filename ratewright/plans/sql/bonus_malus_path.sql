WITH RECURSIVE steps AS (
    SELECT idpol, 0 AS claim_free_years, bonus_malus AS bm_value FROM stage_policies
    UNION ALL
    SELECT idpol, claim_free_years + 1, greatest((bm_value::BIGINT * 19 + 10) // 20, 50)::INT
    FROM steps
    WHERE bm_value > 50 AND claim_free_years < 25
)
SELECT steps.*, bm_band FROM steps JOIN band_labels ON value = greatest(least(bm_value, 101), -1)
