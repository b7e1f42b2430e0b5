WITH events AS (
    SELECT DISTINCT ON (idpol, changed_at) *,
           if(cancelled, NULL, (claim_nb, exposure, veh_power, veh_age, driv_age, bonus_malus,
                                veh_brand, veh_gas, area, density, region)) AS state
    FROM policy_versions
    WHERE idpol IS NOT NULL
    ORDER BY idpol, changed_at, record_id DESC
), openings AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY idpol ORDER BY changed_at NULLS FIRST)
)
SELECT idpol, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY idpol ORDER BY changed_at NULLS FIRST) AS valid_to,
       * EXCLUDE (idpol, changed_at, record_id, delivered_on, cancelled, state)
FROM openings
QUALIFY NOT cancelled
