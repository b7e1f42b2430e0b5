-- Every policy once per rating factor, with its level as text.
SELECT idpol, exposure, claim_count, policy_loss_capped,
       unnest(['age_band', 'veh_age_band', 'bm_band', 'veh_power', 'veh_brand', 'veh_gas', 'area',
               'region']) AS factor_name,
       unnest([age_band, veh_age_band, bm_band, veh_power::VARCHAR, veh_brand, veh_gas, area,
               region]) AS factor_level
FROM banded_policies
