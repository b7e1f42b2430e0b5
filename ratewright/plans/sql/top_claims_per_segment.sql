SELECT region, age_band,
       row_number() OVER (segment ORDER BY claim_amount DESC, idpol)::INT AS claim_rank,
       idpol, claim_amount, claim_amount / sum(claim_amount) OVER segment AS share_of_segment
FROM insured_claims
WINDOW segment AS (PARTITION BY region, age_band)
QUALIFY claim_rank <= 10
