SELECT idpol, age_band, veh_age_band, bm_band FROM banded_policies
