SELECT * FROM policy_base WHERE accident_year = 2019
