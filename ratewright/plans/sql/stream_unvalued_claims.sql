SELECT claim_id, min(valued_at) AS reported_at,
       min(valued_at) FILTER (isfinite(claimamount)) AS first_valued_at
FROM claim_feed
GROUP BY ALL
HAVING reported_at + INTERVAL 720 HOURS
    < coalesce(first_valued_at, (SELECT max(valued_at) FROM claim_feed))
