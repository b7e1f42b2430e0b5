SELECT claim_id, idpol, received_at, claimamount AS claim_amount, region, age_band
FROM claim_feed
LEFT JOIN banded_policies USING (idpol)
WHERE isfinite(claimamount) AND claimamount > 16793.70
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at, record_id) = 1
