SELECT idpol, amount AS claim_amount FROM finite_claims WHERE amount > 0
