WITH deciding AS (
    SELECT DISTINCT ON (idpol) *
    FROM policy_feed
    WHERE idpol IS NOT NULL AND (change_type = 'cancel' OR change_type = 'upsert'
        AND drivage BETWEEN 18 AND 100 AND exposure > 0 AND exposure <= 1)
    ORDER BY idpol, changed_at DESC, record_id DESC
)
SELECT *, NULL::TIMESTAMPTZ AS changed_at FROM stage_policies ANTI JOIN deciding USING (idpol)
UNION ALL
SELECT idpol, claimnb, exposure, vehpower, vehage, drivage, bonusmalus, trim(vehbrand, ' '), vehgas,
       area, density, coalesce(region_canonical, trim(region, ' ')), accident_year, changed_at
FROM deciding
JOIN id_years USING (idpol)
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
WHERE change_type = 'upsert'
