SELECT delivered_on, source_system, count(*) AS upserts,
       count(*) FILTER ((drivage BETWEEN 18 AND 100 AND exposure > 0 AND exposure <= 1) IS NOT TRUE)
           AS out_of_range,
       count(region) - count(region_key) AS unknown_region,
       100 * (count(*) - count(bonusmalus)) / count(*) AS bm_null_rate_pct,
       bm_null_rate_pct <= 5 AS passed
FROM policy_feed
LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
WHERE change_type = 'upsert'
GROUP BY 1, 2
