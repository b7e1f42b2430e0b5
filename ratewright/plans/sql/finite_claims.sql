-- The raw claims with NaN and infinite amounts as null.
SELECT idpol, CASE WHEN isfinite(claimamount) THEN claimamount END AS amount
FROM raw_claims
