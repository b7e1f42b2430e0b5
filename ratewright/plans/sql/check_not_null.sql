WITH counts AS (
    SELECT 'stage_policies' AS model, count(*) AS size,
           unnest(['idpol', 'exposure', 'driv_age', 'bonus_malus', 'region', 'veh_gas',
                   'accident_year']) AS column_name,
           unnest([count(idpol), count(exposure), count(driv_age), count(bonus_malus),
                   count(region), count(veh_gas), count(accident_year)]) AS present
    FROM stage_policies
    UNION ALL
    SELECT 'stage_claims', count(*), unnest(['idpol', 'claim_amount']),
           unnest([count(idpol), count(claim_amount)])
    FROM stage_claims
    UNION ALL
    SELECT table_name, count(mart),
           unnest(['accident_year', 'age_band', 'veh_age_band', 'bm_band', 'earned_exposure',
                   'burning_cost_capped']),
           unnest([count(accident_year), count(age_band), count(veh_age_band), count(bm_band),
                   count(earned_exposure), count(burning_cost_capped)])
    FROM export_marts
    LEFT JOIN mart_figures ON mart = table_name
    GROUP BY 1
)
SELECT model, 'not_null' AS test_name, column_name, size - present AS failures,
       failures = 0 AS passed
FROM counts
WHERE CASE column_name WHEN 'age_band' THEN model <> 'mart_by_bonus_malus'
                       WHEN 'bm_band' THEN model = 'mart_by_bonus_malus'
                       WHEN 'veh_age_band' THEN model = 'mart_heatmap' ELSE true END
