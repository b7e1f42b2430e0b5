WITH thresholds AS (
    SELECT m AS cap_multiple, (m * 16793.70)::DOUBLE AS threshold,
           (SELECT sum(exposure) FROM stage_policies) AS years
    FROM unnest([1, 2, 4, 8]) multiples(m)
)
SELECT cap_multiple, threshold, count(claim_amount) AS claims_above,
       claims_above / sum(ln(claim_amount / threshold)) AS tail_index,
       coalesce(sum(claim_amount - threshold) / years, 0) AS observed_load,
       CASE WHEN tail_index > 1 THEN claims_above * threshold / (tail_index - 1) / years END
           AS fitted_load
FROM thresholds
LEFT JOIN insured_claims ON claim_amount > threshold
GROUP BY cap_multiple, threshold, years
