SELECT idpol, bonus_malus, bm_band FROM banded_policies
