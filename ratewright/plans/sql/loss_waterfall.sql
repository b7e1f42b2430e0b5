WITH judged AS (
    SELECT CASE WHEN amount IS NULL THEN 'unvalued'
                WHEN amount <= 0 THEN 'not_positive'
                WHEN idpol IN (SELECT idpol FROM stage_policies) THEN 'counted'
                WHEN idpol IN (SELECT idpol FROM raw_policies) THEN 'policy_dropped'
                ELSE 'no_policy' END AS fate,
           coalesce(amount, 0) AS euros
    FROM finite_claims
)
SELECT outcome, count(fate) AS claim_rows, coalesce(sum(euros), 0) AS amount,
       sum(least(coalesce(euros, 0), 16793.70)) AS capped_amount
FROM unnest(['unvalued', 'not_positive', 'no_policy', 'policy_dropped', 'counted']) listed(outcome)
LEFT JOIN judged ON fate = outcome
GROUP BY ALL
