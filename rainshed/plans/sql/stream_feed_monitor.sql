SELECT
    to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS rows_received,
    count(*) - count(DISTINCT slot_id) AS repeats,
    count(DISTINCT slot_id) FILTER (epoch_us(received_at) - epoch_us(run_ts) > 86400000000) AS late_rows,
    count(DISTINCT slot_id) FILTER (datetime IS NULL OR coalesce(adm4, '') = '') AS keyless_rows,
    count(DISTINCT slot_id) FILTER (
        t < -5 OR t > 55 AND NOT isnan(t) OR hu < 0 OR hu > 100 OR ws < 0 OR tp < 0
    ) AS impossible_rows
FROM forecast_slots
GROUP BY hour_start
