SELECT idpol, count(*) AS claim_count, sum(claim_amount) AS policy_loss_raw,
       sum(least(claim_amount, 16793.70)) AS policy_loss_capped
FROM claim_feed_upsert
WHERE idpol IS NOT NULL AND isfinite(claim_amount) AND claim_amount > 0
GROUP BY ALL
