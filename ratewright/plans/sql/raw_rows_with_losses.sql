-- Every raw policy row with its bands and the whole loss of its id, null without a valued claim.
SELECT p.idpol, drivage, exposure, a.age_band, v.veh_age_band, b.bm_band, loss, capped_loss,
       CASE WHEN isfinite(exposure) THEN exposure::DECIMAL(18, 9) END AS years
FROM raw_policies p
JOIN band_labels a ON a.value = greatest(least(drivage, 101), -1)
JOIN band_labels v ON v.value = greatest(least(vehage, 101), -1)
JOIN band_labels b ON b.value = greatest(least(bonusmalus, 101), -1)
LEFT JOIN (
    SELECT idpol, sum(amount::DECIMAL(18, 2)) AS loss,
           sum(least(amount, 16793.70)::DECIMAL(18, 2)) AS capped_loss
    FROM finite_claims
    WHERE amount IS NOT NULL
    GROUP BY ALL
) USING (idpol)
