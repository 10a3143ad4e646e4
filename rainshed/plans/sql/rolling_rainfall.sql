SELECT
    slot.adm4,
    slot.datetime,
    sum(past.tp) FILTER (past.datetime > slot.datetime - INTERVAL 24 HOUR) AS rain_24h,
    count(past.tp) FILTER (past.datetime > slot.datetime - INTERVAL 24 HOUR) AS slots_24h,
    sum(past.tp) AS rain_72h,
    count(past.tp) AS slots_72h
FROM slots_clean AS slot
JOIN slots_clean AS past
    ON past.adm4 = slot.adm4
    AND past.datetime <= slot.datetime
    AND past.datetime > slot.datetime - INTERVAL 72 HOUR
GROUP BY ALL
