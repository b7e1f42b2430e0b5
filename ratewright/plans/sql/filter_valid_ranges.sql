SELECT * FROM raw_policies WHERE drivage BETWEEN 18 AND 100 AND exposure > 0 AND exposure <= 1
