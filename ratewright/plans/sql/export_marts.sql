SELECT table_name, count(mart) AS row_count, count(DISTINCT accident_year) AS years,
       coalesce(round(sum(earned_exposure), 1), 0) AS total_exposure,
       coalesce(sum(total_capped_losses), 0) AS total_losses
FROM unnest(['mart_by_age', 'mart_by_bonus_malus', 'mart_heatmap']) names(table_name)
LEFT JOIN mart_figures ON mart = table_name
GROUP BY ALL
