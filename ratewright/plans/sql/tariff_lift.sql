WITH priced AS (
    SELECT round(annual_premium + 1e-9, 2) AS premium, nanoyears, cents
    FROM banded_policies p
    JOIN rate_policies r ON p.idpol IS NOT DISTINCT FROM r.idpol
), placed AS (
    SELECT *, sum(nanoyears) OVER (ORDER BY premium DESC) AS from_here,
           sum(nanoyears) OVER () AS book
    FROM priced
)
SELECT (1 + 10 * (book - from_here) // book)::INT AS band_no,
       sum(premium * nanoyears) / sum(nanoyears) AS mean_rate, count(*) AS policy_count,
       sum(nanoyears) / 1e9 AS earned_exposure, sum(cents) / 100 / earned_exposure AS burning_cost
FROM placed
GROUP BY 1
