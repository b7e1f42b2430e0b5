SELECT idpol, count(*) AS n_records, count(DISTINCT p) AS n_versions, n_versions > 1 AS conflicting
FROM (SELECT * REPLACE (if(isfinite(exposure), exposure, NULL) AS exposure) FROM raw_policies) p
WHERE idpol IS NOT NULL
GROUP BY 1
HAVING n_records > 1
