SELECT
    adm4_code,
    count(*) FILTER (status = 'uploaded') AS uploaded,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    max(run_ts) FILTER (status = 'uploaded') AS last_upload_ts,
    last(remembered ORDER BY run_ts) AS content_md5
FROM ingest_steps
GROUP BY adm4_code
