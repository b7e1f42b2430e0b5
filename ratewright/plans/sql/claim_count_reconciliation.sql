SELECT idpol, claim_nb, claim_count, claim_nb - claim_count AS difference,
       CASE sign(difference) WHEN 1 THEN 'claims_missing' WHEN -1 THEN 'claims_extra'
            ELSE 'count_missing' END AS finding
FROM policy_base
WHERE claim_nb IS DISTINCT FROM claim_count
