WITH raw_curve AS (
    SELECT row_number() OVER dearest AS policy_count,
           sum(policy_loss_raw) OVER dearest / nullif(sum(policy_loss_raw) OVER (), 0) AS raw_share
    FROM policy_base
    WINDOW dearest AS (ORDER BY policy_loss_raw DESC, idpol)
), capped_curve AS (
    SELECT row_number() OVER dearest AS policy_count,
           sum(cents) OVER dearest / nullif(sum(cents) OVER (), 0) AS capped_share
    FROM banded_policies
    WINDOW dearest AS (ORDER BY cents DESC, idpol)
)
SELECT *
FROM (
    SELECT n::INT AS per_mille,
           ((SELECT count(*) FROM policy_base) * n + 999) // 1000 AS policy_count
    FROM range(1, 1001) points(n)
)
LEFT JOIN raw_curve USING (policy_count)
LEFT JOIN capped_curve USING (policy_count)
