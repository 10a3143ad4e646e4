SELECT
    *,
    CASE
        WHEN run_stamp IS NULL THEN 'no_snapshot'
        WHEN registry_md5 IS NULL THEN 'unregistered'
        WHEN stored_md5 IS NULL THEN 'unverifiable'
        WHEN stored_md5 <> registry_md5 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM (SELECT snapshot_key, run_stamp, content_md5 AS stored_md5 FROM opened_snapshots WHERE is_latest)
FULL JOIN (
    SELECT entry_key AS snapshot_key, content_md5 AS registry_md5
    FROM checksum_registry
    WHERE source = 'forecast'
) USING (snapshot_key)
