-- The cleaned claims of cleaned policies, with the policy's segment.
SELECT idpol, claim_amount, region, age_band, bm_band
FROM stage_claims
JOIN banded_policies USING (idpol)
