SELECT age_band, bm_band, count(*) AS claim_count,
       count(*) FILTER (claim_amount > 16793.70) AS above_cap, avg(claim_amount) AS mean_claim,
       quantile_cont(claim_amount, 0.5) AS p50, quantile_cont(claim_amount, 0.9) AS p90,
       quantile_cont(claim_amount, 0.99) AS p99, max(claim_amount) AS max_claim
FROM insured_claims
GROUP BY ALL
