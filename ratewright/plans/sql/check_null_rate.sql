SELECT 20 * missing <= size AS passed,
       coalesce((2000000 * missing + size) // nullif(2 * size, 0) / 10000, 0) AS null_rate_pct,
       5::DOUBLE AS threshold_pct
FROM (SELECT count(*) AS size, count(*) - count(bonus_malus) AS missing FROM stage_policies)
