SELECT claim_id, idpol, loss_date, claimamount AS claim_amount, handler_note, valued_at,
       min(valued_at) OVER claim AS reported_at
FROM claim_feed
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (claim ORDER BY valued_at DESC, record_id DESC) = 1
