-- The archive's rows that have a key, with impossible values as null.
SELECT * REPLACE (
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN t BETWEEN -5 AND 55 THEN t END AS t,
    CASE WHEN hu BETWEEN 0 AND 100 THEN hu END AS hu,
    CASE WHEN isfinite(ws) AND ws >= 0 THEN ws END AS ws,
    CASE WHEN isfinite(tp) AND tp >= 0 THEN tp END AS tp
)
FROM forecast_slots
WHERE adm4 <> '' AND datetime IS NOT NULL
