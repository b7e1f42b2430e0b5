SELECT y.* FROM raw_policies p JOIN id_years y ON p.idpol IS NOT DISTINCT FROM y.idpol
