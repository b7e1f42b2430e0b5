SELECT row_count >= baseline * 9 // 10 AS passed, row_count, baseline,
       baseline * 9 // 10 AS threshold_90pct,
       (20000 * row_count + baseline) // nullif(2 * baseline, 0) / 100 AS pct_of_baseline
FROM (
    SELECT count(*) AS row_count, (SELECT count(DISTINCT idpol) FROM raw_policies) AS baseline
    FROM stage_policies
)
