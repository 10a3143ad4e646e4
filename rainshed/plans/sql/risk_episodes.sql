WITH pauses AS (
    SELECT
        *,
        epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY adm4 ORDER BY datetime)) AS pause
    FROM rated_slots
    WHERE risky
), placed AS (
    SELECT
        *,
        max(CASE WHEN pause IS NULL OR pause > 10800000000 THEN datetime END)
            OVER (PARTITION BY adm4 ORDER BY datetime) AS starts_at
    FROM pauses
)
SELECT
    adm4,
    starts_at,
    max(datetime) + INTERVAL 3 HOUR AS ends_at,
    count(*) AS slots,
    count(*) FILTER (score = 4) AS extreme_slots,
    sum(tp) AS tp_sum,
    max(ws) AS ws_max
FROM placed
GROUP BY adm4, starts_at
