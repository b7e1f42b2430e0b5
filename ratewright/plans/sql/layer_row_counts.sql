SELECT 'raw_policies' AS table_name, count(*) AS row_count FROM raw_policies
UNION ALL SELECT 'raw_claims', count(*) FROM raw_claims
UNION ALL SELECT 'stage_policies', count(*) FROM stage_policies
UNION ALL SELECT 'stage_claims', count(*) FROM stage_claims
UNION ALL SELECT 'cap_claims', count(*) FROM cap_claims
UNION ALL SELECT 'policy_losses', count(*) FROM policy_losses
UNION ALL SELECT 'policy_base', count(*) FROM policy_base
UNION ALL SELECT table_name, row_count FROM export_marts
