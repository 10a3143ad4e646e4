SELECT
    run_day,
    count(*) AS documents,
    count(*) FILTER (NOT readable) AS unreadable,
    coalesce(sum(slots), 0)::BIGINT AS slot_rows,
    unreadable = 0 AND slot_rows > 0 AS publish
FROM latest_by_day
JOIN snapshot_validation USING (object_path)
GROUP BY run_day
