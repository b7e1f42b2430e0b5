SELECT id::BIGINT AS idpol, claimamount
FROM (
    SELECT texts, TRY_CAST(texts['idpol'] AS DECIMAL(38, 10)) AS id,
           TRY_CAST(texts['claimamount'] AS DOUBLE) AS claimamount
    FROM delivered_records
    WHERE kind = 'claim' AND titles = ['claimamount', 'idpol']
)
WHERE (texts['idpol'] IS NULL OR id = floor(id))
    AND (texts['claimamount'] IS NULL OR isfinite(claimamount))
