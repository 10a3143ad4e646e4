SELECT
    run_ts,
    strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%SZ') AS run_stamp,
    'loader' AS operator_id,
    count(*) AS total_files,
    count(*) FILTER (status = 'uploaded') AS uploaded,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    failed = 0 AS succeeded
FROM ingest_steps
GROUP BY run_ts
