SELECT e[1] AS age_exposure, e[2] AS bm_exposure, e[3] AS heatmap_exposure,
       l[1] AS age_losses, l[2] AS bm_losses, l[3] AS heatmap_losses,
       (round(greatest(abs(e[1] - e[2]), abs(e[1] - e[3])), 1) <= 1
           AND greatest(abs(l[1] - l[2]), abs(l[1] - l[3])) <= 5) IS TRUE AS passed,
       CASE WHEN NOT passed THEN 'exposure or losses mismatch across marts' END AS failure_reason
FROM (
    SELECT list(total_exposure ORDER BY table_name) AS e,
           list(total_losses ORDER BY table_name) AS l
    FROM export_marts
    WHERE row_count > 0
)
