SELECT n_claims, mean_claim, q[1] AS p50, q[2] AS p90, q[3] AS p95, q[4] AS p99, q[5] AS p99_5,
       q[6] AS p99_9, q[7] AS max_claim
FROM (
    SELECT count(*) AS n_claims, avg(amount) AS mean_claim,
           quantile_cont(amount, [0.5, 0.9, 0.95, 0.99, 0.995, 0.999, 1]) AS q
    FROM finite_claims
)
