SELECT idpol, drivage AS driv_age, exposure, loss::DOUBLE AS policy_total_loss
FROM raw_rows_with_losses
WHERE drivage < 25 AND loss IS NOT NULL
ORDER BY loss DESC, idpol, drivage, years
LIMIT 10
