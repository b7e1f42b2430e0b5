SELECT idpol, veh_age, veh_age_band FROM banded_policies
