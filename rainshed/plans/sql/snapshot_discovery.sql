SELECT
    object_path,
    snapshot_key,
    run_stamp,
    CASE
        WHEN snapshot_key IS NULL THEN 'ignored'
        WHEN run_stamp = max(run_stamp) OVER (PARTITION BY snapshot_key) THEN 'latest'
        ELSE 'superseded'
    END AS status
FROM bronze_objects
LEFT JOIN stored_snapshots USING (object_path)
