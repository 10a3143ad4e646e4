-- Walks through each code's files one by one, carrying the remembered checksum along.
WITH RECURSIVE walk AS (
    SELECT adm4_code, 0::BIGINT AS step, NULL::VARCHAR AS status, entry.content_md5 AS remembered
    FROM landed_files
    LEFT JOIN checksum_registry AS entry ON source = 'forecast' AND entry_key = adm4_code
    WHERE landed_files.step = 1
    UNION ALL
    SELECT
        file.adm4_code,
        file.step,
        CASE WHEN content_md5 = remembered THEN 'skipped' WHEN valid_json THEN 'uploaded' ELSE 'failed' END,
        CASE WHEN valid_json THEN content_md5 ELSE remembered END
    FROM walk
    JOIN landed_files AS file ON file.adm4_code = walk.adm4_code AND file.step = walk.step + 1
)
SELECT * FROM walk JOIN landed_files USING (adm4_code, step)
