WITH deviations AS (
    SELECT accident_year,
           (100 * abs(count(*) / avg(count(*)) OVER () - 1))::DECIMAL(18, 10) AS deviation
    FROM stage_policies
    GROUP BY 1
), checks AS (
    SELECT 'row_count' AS check_name, row_count::DOUBLE AS observed,
           threshold_90pct::DOUBLE AS threshold, NULL::INT AS worst_year, passed
    FROM check_row_count
    UNION ALL SELECT 'null_rate', null_rate_pct, 5, NULL, passed FROM check_null_rate
    UNION ALL
    SELECT 'exposure_reconcile', absolute_diff_py, 1, NULL, passed FROM check_exposure_reconcile
    UNION ALL
    SELECT 'partition_balance', round(max(deviation), 2)::DOUBLE, 50,
           first(accident_year ORDER BY deviation DESC, accident_year),
           (max(deviation) <= 50) IS TRUE
    FROM deviations
)
SELECT *, bool_and(passed) OVER () AS published FROM checks
