SELECT idpol, driv_age, age_band FROM banded_policies
