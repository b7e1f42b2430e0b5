SELECT * FROM mart_by_age
