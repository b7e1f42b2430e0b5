SELECT r.*, b.bm_band AS next_bm_band
FROM (
    SELECT idpol, bonus_malus, claim_count,
           CASE WHEN bonus_malus IS NOT NULL THEN least(greatest(floor(
               bonus_malus * if(claim_count = 0, 0.95, pow(1.25, least(claim_count, 100)))
               + 0.500000001
           ), 50), 350)::INT END AS next_bonus_malus,
           bm_band
    FROM banded_policies
) r
JOIN band_labels b ON value = least(next_bonus_malus, 101)
