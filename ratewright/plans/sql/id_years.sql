-- The accident year of every id that occurs anywhere.
SELECT idpol, CASE WHEN slot < 30 THEN 2017 WHEN slot < 65 THEN 2018 ELSE 2019 END AS accident_year
FROM (
    SELECT idpol, ('0x' || md5(idpol::VARCHAR)[:8])::BIGINT % 100 AS slot
    FROM (
        SELECT idpol FROM raw_policies
        UNION SELECT idpol FROM raw_claims
        UNION SELECT idpol FROM policy_feed
    )
)
