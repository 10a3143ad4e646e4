WITH runs AS (
    SELECT adm4, run_ts, first(state ORDER BY slot_id) AS state FROM village_states GROUP BY ALL
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY adm4 ORDER BY run_ts) AS changed
    FROM runs
), periods AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY adm4 ORDER BY run_ts))::INT AS period_no, state.*
    FROM changes
)
SELECT
    adm4, period_no, desa, kecamatan, kotkab, lat, lon,
    min(run_ts) AS valid_from,
    lead(min(run_ts)) OVER (PARTITION BY adm4 ORDER BY period_no) AS valid_to,
    count(*) AS runs
FROM periods
GROUP BY adm4, period_no, desa, kecamatan, kotkab, lat, lon
