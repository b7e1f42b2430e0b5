WITH caps AS (
    SELECT unnest(['p90', 'p95', 'p99', 'p99_5', 'p99_9']) AS cap_name,
           unnest([p90, p95, p99, p99_5, p99_9]) AS cap
    FROM severity_profile
), sums AS (
    SELECT cap_name, age_band, cap, earned_exposure AS years,
           coalesce(sum(if(claim_amount > cap, cap, claim_amount)), 0) AS kept,
           sum(if(claim_amount > cap, claim_amount - cap, 0)) AS excess
    FROM capping_impact LEFT JOIN insured_claims USING (age_band), caps
    GROUP BY ALL
)
SELECT cap_name, age_band, cap, kept / years AS burning_cost, excess / years AS excess_cost,
       kept / years / nullif(sum(kept) OVER book / sum(years) OVER book, 0) AS relativity
FROM sums
WINDOW book AS (PARTITION BY cap_name)
