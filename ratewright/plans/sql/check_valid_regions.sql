SELECT idpol, region
FROM stage_policies
ANTI JOIN region_lookup ON region = region_canonical
WHERE region IS NOT NULL
