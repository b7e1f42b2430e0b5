SELECT p.idpol, accident_year, p.* EXCLUDE (idpol, accident_year),
       coalesce(COLUMNS('claim_count|policy_loss_'), 0),
       (l.idpol IS NOT NULL)::INT AS has_claim
FROM stage_policies p
LEFT JOIN policy_losses l ON p.idpol = l.idpol
