SELECT * EXCLUDE (mart, segment, bm_band, relativity_in_year)
FROM mart_figures
WHERE mart = 'mart_heatmap'
