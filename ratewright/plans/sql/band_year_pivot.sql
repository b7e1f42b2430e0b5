SELECT mart, segment,
       max(burning_cost_capped) FILTER (accident_year = 2017) AS bc_2017,
       max(burning_cost_capped) FILTER (accident_year = 2018) AS bc_2018,
       max(burning_cost_capped) FILTER (accident_year = 2019) AS bc_2019
FROM mart_figures
GROUP BY ALL
