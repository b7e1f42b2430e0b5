SELECT unnest(['duplicate_policy', 'region_case', 'region_padding', 'brand_padding', 'bad_age',
               'bad_exposure']) AS defect,
       unnest([count(*) - count(DISTINCT [idpol]),
               count(*) FILTER (trim(region, ' ') <> region_canonical),
               count(*) FILTER (region LIKE ' %' OR region LIKE '% '),
               count(*) FILTER (vehbrand LIKE ' %' OR vehbrand LIKE '% '),
               count(*) FILTER ((drivage BETWEEN 18 AND 100) IS NOT TRUE),
               count(*) FILTER ((exposure > 0 AND exposure <= 1) IS NOT TRUE)]) AS row_count,
       count(*) AS table_rows
FROM raw_policies
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
UNION ALL SELECT 'null_amount', count(*) - count(amount), count(*) FROM finite_claims
UNION ALL SELECT 'orphan_claim', (SELECT count(*) FROM orphan_claims), count(*) FROM raw_claims
