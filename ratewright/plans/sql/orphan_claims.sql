SELECT idpol, claimamount AS claim_amount FROM raw_claims ANTI JOIN raw_policies USING (idpol)
