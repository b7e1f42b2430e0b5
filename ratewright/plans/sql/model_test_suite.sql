SELECT *, failures = 0 AS passed
FROM (
    SELECT * EXCLUDE (passed) FROM check_not_null
    UNION ALL
    SELECT 'stage_policies', unnest(['unique', 'accepted_values']),
           unnest(['idpol', 'accident_year']),
           unnest([count(idpol) - count(DISTINCT idpol),
                   count(DISTINCT accident_year) FILTER (accident_year NOT BETWEEN 2017 AND 2019)])
    FROM stage_policies
    UNION ALL
    SELECT table_name, 'accepted_values', 'accident_year',
           count(DISTINCT accident_year) FILTER (accident_year NOT BETWEEN 2017 AND 2019)
    FROM export_marts
    LEFT JOIN mart_figures ON mart = table_name
    GROUP BY 1
    UNION ALL
    SELECT 'stage_policies', 'accepted_values', 'veh_gas', count(*) FROM check_accepted_values
    UNION ALL SELECT 'stage_policies', 'valid_regions', 'region', count(*) FROM check_valid_regions
    UNION ALL
    SELECT 'marts', 'totals_reconcile', 'totals', (NOT passed)::BIGINT FROM check_marts_reconcile
)
