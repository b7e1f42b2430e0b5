WITH counts AS (
    SELECT 'raw_policies' AS table_name,
           unnest(['idpol', 'claimnb', 'exposure', 'vehpower', 'vehage', 'drivage', 'bonusmalus',
                   'vehbrand', 'vehgas', 'area', 'density', 'region']) AS column_name,
           count(*) AS row_count,
           unnest([count(idpol), count(claimnb), count(*) FILTER (isfinite(exposure)),
                   count(vehpower), count(vehage), count(drivage), count(bonusmalus),
                   count(vehbrand), count(vehgas), count(area), count(density), count(region)])
               AS present
    FROM raw_policies
    UNION ALL
    SELECT 'raw_claims', unnest(['idpol', 'claimamount']), count(*),
           unnest([count(idpol), count(amount)])
    FROM finite_claims
)
SELECT * EXCLUDE (present), row_count - present AS null_count,
       100 * null_count / greatest(row_count, 1) AS null_rate_pct,
       20 * null_count <= row_count AS passed
FROM counts
