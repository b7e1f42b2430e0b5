SELECT idpol, count(*) AS claim_count,
       sum(claim_amount_raw::DECIMAL(18, 2))::DOUBLE AS policy_loss_raw,
       sum(claim_amount_capped::DECIMAL(18, 2))::DOUBLE AS policy_loss_capped
FROM cap_claims
GROUP BY ALL
