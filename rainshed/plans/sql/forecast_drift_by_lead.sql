SELECT
    12 * floor((epoch_us(datetime) - epoch_us(run_ts)) / 43200e6)::BIGINT AS lead_hours,
    count(*) AS pairs,
    count(t - last_t) AS t_pairs,
    avg(t - last_t) AS t_bias,
    avg(abs(t - last_t)) AS t_mae,
    count(*) FILTER (risky AND last_risky) AS hits,
    count(*) FILTER (risky AND NOT last_risky) AS false_alarms,
    count(*) FILTER (NOT risky AND last_risky) AS misses
FROM (
    SELECT *, first_value(t) OVER newest AS last_t, first_value(risky) OVER newest AS last_risky
    FROM slot_versions
    WINDOW newest AS (PARTITION BY adm4, datetime ORDER BY run_ts DESC)
    QUALIFY row_number() OVER newest > 1
)
GROUP BY lead_hours
