SELECT
    field,
    slot ->> field AS raw_value,
    count(*) AS slots,
    min(run_stamp) AS first_run,
    max(run_stamp) AS last_run
FROM (
    UNPIVOT (
        SELECT object_path, slot_no, COLUMNS([
            'datetime', 'local_datetime', 'analysis_date',
            't', 'tcc', 'tp', 'weather', 'wd_deg', 'ws', 'hu', 'vs'
        ]) IS NULL
        FROM forecast_flatten
    )
    ON COLUMNS(* EXCLUDE (object_path, slot_no)) INTO NAME field VALUE lost
)
JOIN slot_objects USING (object_path, slot_no)
JOIN stored_snapshots USING (object_path)
WHERE lost AND raw_value IS NOT NULL
GROUP BY ALL
