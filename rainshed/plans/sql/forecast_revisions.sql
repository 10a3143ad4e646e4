SELECT
    adm4,
    datetime,
    count(*) AS versions,
    first(t ORDER BY run_ts) AS first_t,
    last(t ORDER BY run_ts) AS last_t,
    max(t) - min(t) AS t_spread,
    first(weather ORDER BY run_ts) AS first_weather,
    last(weather ORDER BY run_ts) AS last_weather,
    count(*) FILTER (flipped) AS risk_flips
FROM (
    SELECT *, risky <> lag(risky) OVER (PARTITION BY adm4, datetime ORDER BY run_ts) AS flipped
    FROM slot_versions
)
GROUP BY adm4, datetime
HAVING count(*) >= 2
