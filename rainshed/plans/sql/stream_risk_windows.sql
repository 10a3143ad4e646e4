SELECT
    kotkab,
    to_timestamp(floor(epoch(datetime) / 21600) * 21600) AS window_start,
    count(*) AS slots,
    count(*) FILTER (risky) AS risky_slots,
    count(DISTINCT adm4) FILTER (risky) AS risky_villages
FROM rated_slots
GROUP BY ALL
