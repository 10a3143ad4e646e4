SELECT *
FROM (
    SELECT
        'snapshot' AS kind,
        snapshot_key AS name,
        run_stamp AS revision,
        try_strptime(run_stamp, '%Y%m%dT%H%M%SZ') AT TIME ZONE 'UTC' AS written_at,
        strlen(body) AS size_bytes
    FROM stored_snapshots
    QUALIFY run_stamp < max(run_stamp) OVER (PARTITION BY snapshot_key)
    UNION ALL
    SELECT if(committed, 'version', 'unfinished'), table_name, version::VARCHAR, written_at, size_bytes
    FROM table_versions
    QUALIFY version IS DISTINCT FROM max(version) FILTER (committed) OVER (PARTITION BY table_name)
)
WHERE written_at < TIMESTAMPTZ '2026-01-15 00:00:00+00'
