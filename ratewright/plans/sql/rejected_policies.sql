SELECT * EXCLUDE (place),
       CASE WHEN place > 1 THEN 'duplicate'
            WHEN (drivage BETWEEN 18 AND 100) IS NOT TRUE THEN 'bad_age'
            WHEN (exposure > 0 AND exposure <= 1) IS NOT TRUE THEN 'bad_exposure' END AS reason
FROM numbered_policy_rows
WHERE reason IS NOT NULL
