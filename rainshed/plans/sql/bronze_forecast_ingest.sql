SELECT run_ts, adm4_code, content_md5, status FROM ingest_steps
