SELECT
    run_ts,
    file_name,
    left(file_name, -5) AS adm4_code,
    strlen(content) AS size_bytes,
    md5(content) AS content_md5,
    json_valid(content) AS valid_json,
    row_number() OVER (PARTITION BY file_name ORDER BY run_ts) AS step
FROM forecast_files
WHERE ends_with(file_name, '.json')
