SELECT
    left(run_stamp, 8) AS run_day,
    count(*) AS snapshots,
    count(DISTINCT snapshot_key) AS snapshot_keys,
    count(DISTINCT run_stamp) AS runs,
    sum(strlen(body))::BIGINT AS body_bytes
FROM stored_snapshots
GROUP BY run_day
