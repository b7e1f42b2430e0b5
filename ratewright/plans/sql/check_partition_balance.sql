SELECT (2 * list_max(gaps) <= size) IS TRUE AS passed,
       sizes[1] AS rows_2017, sizes[2] AS rows_2018, sizes[3] AS rows_2019,
       round(coalesce(size, 0) / 3, 1) AS mean_rows,
       2016 + list_position(gaps, list_max(gaps)) AS worst_year,
       (20000 * list_max(gaps) + size) // (2 * size) / 100 AS worst_deviation_pct,
       50::DOUBLE AS threshold_pct
FROM (
    SELECT sizes, nullif(list_sum(sizes), 0) AS size,
           [abs(3 * n - list_sum(sizes)) FOR n IN sizes] AS gaps
    FROM (
        SELECT [count(*) FILTER (accident_year = 2017), count(*) FILTER (accident_year = 2018),
                count(*) FILTER (accident_year = 2019)] AS sizes
        FROM stage_policies
    )
)
