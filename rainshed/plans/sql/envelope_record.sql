SELECT
    object_path,
    try_cast(lineage[1] AS TIMESTAMPTZ) AS ingestion_timestamp,
    lineage[2] AS source,
    lineage[3] AS operator_id,
    lineage[4] AS source_file,
    lineage[5] AS adm4_code,
    lineage[6] AS content_md5,
    lineage[7] AS ingest_run_ts
FROM (
    SELECT
        object_path,
        [
            CASE json_type(document, '$._metadata.' || field)
                WHEN 'VARCHAR' THEN json_extract_string(document, '$._metadata.' || field)
            END
            FOR field IN [
                'ingestion_timestamp', 'source', 'operator_id', 'source_file',
                'adm4_code', 'content_md5', 'ingest_run_ts'
            ]
        ] AS lineage
    FROM opened_snapshots
)
