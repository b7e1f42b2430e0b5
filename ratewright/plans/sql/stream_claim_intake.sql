SELECT c.*, accident_year, age_band, bm_band
FROM cap_claims c
LEFT JOIN banded_policies USING (idpol)
