SELECT
    source,
    entry_key,
    coalesce(uploaded_md5, content_md5) AS content_md5,
    CASE
        WHEN checksum_registry.content_md5 IS NULL THEN 'inserted'
        WHEN checksum_registry.content_md5 <> uploaded_md5 THEN 'updated'
        ELSE 'kept'
    END AS action
FROM checksum_registry
FULL JOIN (
    SELECT 'forecast' AS source, adm4_code AS entry_key, arg_max(content_md5, run_ts) AS uploaded_md5
    FROM ingest_steps
    WHERE status = 'uploaded'
    GROUP BY adm4_code
) USING (source, entry_key)
