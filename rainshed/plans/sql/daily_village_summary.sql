SELECT
    adm4,
    local_date,
    count(*) AS slots,
    min(t) AS t_min,
    max(t) AS t_max,
    avg(t) AS t_mean,
    sum(tp) AS tp_sum,
    max(ws) AS ws_max,
    first(weather ORDER BY frequency DESC, weather DESC) AS main_weather,
    first(kategori_risiko ORDER BY score DESC NULLS LAST) AS peak_risk
FROM (
    SELECT
        *,
        local_datetime::DATE AS local_date,
        count(weather) OVER (PARTITION BY adm4, local_date, weather) AS frequency
    FROM rated_slots
    WHERE local_datetime IS NOT NULL
)
GROUP BY adm4, local_date
