SELECT idpol, claim_amount AS claim_amount_raw, least(claim_amount, 16793.70) AS claim_amount_capped
FROM stage_claims
