-- The stored snapshots plus the uploads, which replace any of the same stamp.
SELECT 'forecast/' || snapshot_key || '/raw_' || run_stamp || '.json' AS object_path, *
FROM (
    SELECT snapshot_key, run_stamp, body, NULL AS run_ts FROM stored_snapshots
    UNION ALL
    SELECT
        adm4_code,
        strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%SZ'),
        '{"_metadata": {}, "data": ' || content || '}',
        run_ts
    FROM ingest_steps
    JOIN forecast_files USING (file_name, run_ts)
    WHERE status = 'uploaded'
)
QUALIFY row_number() OVER (PARTITION BY snapshot_key, run_stamp ORDER BY run_ts DESC NULLS LAST) = 1
