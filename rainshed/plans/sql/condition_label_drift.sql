SELECT
    weather,
    weather_desc,
    deskripsi,
    CASE
        WHEN weather IS NULL THEN 'no_code'
        WHEN deskripsi IS NULL THEN 'unknown_code'
        WHEN lower(regexp_replace(weather_desc, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            = lower(deskripsi) THEN 'same'
        ELSE 'differs'
    END AS status,
    count(*) AS slots,
    count(DISTINCT adm4) AS villages
FROM rated_slots
GROUP BY ALL
