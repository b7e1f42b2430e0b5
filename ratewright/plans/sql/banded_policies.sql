-- Policies with losses and bands, and with exposure and capped loss in whole units for exact sums.
SELECT p.*, a.age_band, v.veh_age_band, b.bm_band,
       round(exposure * 1e9)::HUGEINT AS nanoyears,
       round(policy_loss_capped * 100)::HUGEINT AS cents
FROM policy_base p
JOIN band_labels a ON a.value = driv_age
JOIN band_labels v ON v.value = greatest(least(veh_age, 101), -1)
JOIN band_labels b ON b.value = greatest(least(bonus_malus, 101), -1)
