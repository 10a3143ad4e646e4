SELECT
    cells_per_degree,
    floor(lat * cells_per_degree)::INT AS cell_y,
    floor(lon * cells_per_degree)::INT AS cell_x,
    local_datetime::DATE AS local_date,
    count(*) AS slots,
    count(DISTINCT adm4) AS villages,
    count(DISTINCT adm4) FILTER (risky) AS risky_villages,
    max(score) AS peak_score
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM rated_slots)
WHERE local_datetime IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY ALL
