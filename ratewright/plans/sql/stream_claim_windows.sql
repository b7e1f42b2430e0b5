SELECT to_timestamp((floor(epoch(valued_at) / 86400) - back) * 86400) AS window_start,
       count(*) AS record_count, count(*) - count(amount) AS unvalued_count,
       count(*) FILTER (amount > 16793.70) AS above_cap_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(valued_at) > 86400000000) AS late_count,
       avg(least(amount, 16793.70)) FILTER (amount > 0) AS mean_capped
FROM (SELECT *, CASE WHEN isfinite(claimamount) THEN claimamount END AS amount FROM claim_feed),
     range(7) days(back)
GROUP BY ALL
