SELECT p.* REPLACE (coalesce(region_canonical, trim(region, ' ')) AS region)
FROM raw_policies p
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
