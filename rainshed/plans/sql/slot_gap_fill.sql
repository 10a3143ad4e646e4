WITH gaps AS (
    SELECT
        adm4,
        datetime AS start,
        t AS start_t,
        lead(t) OVER in_order AS end_t,
        epoch_us(lead(datetime) OVER in_order) - epoch_us(datetime) AS length
    FROM slots_clean
    WHERE t IS NOT NULL
    WINDOW in_order AS (PARTITION BY adm4 ORDER BY datetime)
), estimates AS (
    SELECT
        adm4,
        start + to_microseconds(elapsed) AS datetime,
        start_t + (end_t - start_t) * elapsed / length AS t
    FROM (SELECT *, unnest(range(1, 8)) * 10800000000 AS elapsed FROM gaps WHERE length <= 86400000000)
    WHERE elapsed < length
)
SELECT estimates.*, if(slots_clean.adm4 IS NULL, 'missing_slot', 'null_value') AS reason
FROM estimates
LEFT JOIN slots_clean USING (adm4, datetime)
