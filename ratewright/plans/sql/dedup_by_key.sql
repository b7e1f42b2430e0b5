SELECT * EXCLUDE (place) REPLACE (CASE WHEN isfinite(exposure) THEN exposure END AS exposure)
FROM numbered_policy_rows
WHERE place = 1
