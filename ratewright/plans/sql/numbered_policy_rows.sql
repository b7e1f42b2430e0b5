-- Raw policy rows with their place among the rows of their id.
SELECT *, row_number() OVER (
    PARTITION BY idpol
    ORDER BY claimnb, CASE WHEN isfinite(exposure) THEN exposure END, vehpower, vehage, drivage,
             bonusmalus, vehbrand, vehgas, area, density, region
) AS place
FROM raw_policies
