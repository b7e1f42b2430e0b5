WITH cut_offs AS (
    SELECT claim_id, loss_quarter,
           unnest(generate_series(0, date_diff('month', loss_quarter, latest_quarter) // 3))::INT
               AS dev_quarter
    FROM (
        SELECT claim_id, date_trunc('quarter', loss_date)::DATE AS loss_quarter,
               date_trunc('quarter', max(valued_at AT TIME ZONE 'UTC') OVER ()) AS latest_quarter
        FROM claim_feed_upsert
    )
), known AS (
    SELECT loss_quarter, dev_quarter,
           if(isfinite(claimamount) AND claimamount > 0, least(claimamount, 16793.70), 0) AS worth
    FROM cut_offs
    JOIN claim_feed USING (claim_id)
    WHERE valued_at AT TIME ZONE 'UTC' < loss_quarter + to_months(3 * dev_quarter + 3)
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, dev_quarter ORDER BY valued_at DESC, record_id DESC
    ) = 1
)
SELECT loss_quarter, dev_quarter, count(worth) AS reported_claims,
       coalesce(sum(worth), 0) AS incurred_capped
FROM (SELECT DISTINCT loss_quarter, dev_quarter FROM cut_offs)
LEFT JOIN known USING (loss_quarter, dev_quarter)
GROUP BY ALL
