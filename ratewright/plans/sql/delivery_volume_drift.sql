WITH nights AS (
    SELECT source_system, delivered_on, count(*) AS size, list_distinct(list(region_key)) AS regions
    FROM policy_feed
    LEFT JOIN region_lookup ON region_key = lower(trim(region, ' '))
    GROUP BY ALL
), calendar AS (
    SELECT *
    FROM (SELECT DISTINCT source_system FROM nights), (
        SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE
            AS delivered_on
        FROM nights
    )
)
SELECT c.*, coalesce(tonight.size, 0) AS row_count, previous.size AS baseline,
       (row_count < baseline * 9 // 10) IS NOT TRUE AS passed,
       coalesce(len(previous.regions)
           - len(list_intersect(previous.regions, coalesce(tonight.regions, []))), 0)
           AS regions_lost
FROM calendar c
LEFT JOIN nights tonight USING (source_system, delivered_on)
ASOF LEFT JOIN nights previous
    ON previous.source_system = c.source_system AND previous.delivered_on < c.delivered_on
