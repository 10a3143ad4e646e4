-- The exact numbers that the sketches of warned villages estimate.
SELECT
    ['day', 'regency', NULL, 'all'][grouping(kotkab, local_date) + 1] AS grain,
    kotkab,
    local_date,
    count(DISTINCT adm4) AS villages
FROM (SELECT *, local_datetime::DATE AS local_date FROM forecast_slots)
WHERE adm4 <> '' AND local_date IS NOT NULL AND weather IN (60, 61, 63, 80, 95, 97)
GROUP BY ROLLUP (kotkab, local_date)
HAVING count(*) > 0
