SELECT n[1]::BIGINT AS idpol, n[2]::BIGINT AS claimnb, years AS exposure, n[3]::INT AS vehpower,
       n[4]::INT AS vehage, n[5]::INT AS drivage, n[6]::INT AS bonusmalus,
       texts['vehbrand'] AS vehbrand, texts['vehgas'] AS vehgas, texts['area'] AS area,
       n[7]::INT AS density, texts['region'] AS region
FROM (
    SELECT texts, TRY_CAST(texts['exposure'] AS DOUBLE) AS years,
           [texts[name] FOR name IN ['idpol', 'claimnb', 'vehpower', 'vehage', 'drivage',
                                     'bonusmalus', 'density']] AS spelled,
           [TRY_CAST(text AS DECIMAL(38, 10)) FOR text IN spelled] AS n
    FROM delivered_records
    WHERE kind = 'policy' AND titles = ['area', 'bonusmalus', 'claimnb', 'density', 'drivage',
        'exposure', 'idpol', 'region', 'vehage', 'vehbrand', 'vehgas', 'vehpower']
)
WHERE len([x FOR x IN n IF x = floor(x)]) = list_count(spelled)
    AND (texts['exposure'] IS NULL OR isfinite(years))
