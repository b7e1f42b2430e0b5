SELECT accident_year, count(*) AS policy_count, sum(has_claim)::BIGINT AS policies_with_claims,
       sum(claim_count) / sum(exposure) AS claim_frequency
FROM policy_base
GROUP BY ALL
