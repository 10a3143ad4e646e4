-- Leaves out reason, whose wording is free.
SELECT
    object_path,
    enveloped,
    readable,
    CASE WHEN readable THEN coalesce(found, 0) END AS slots,
    operator_id,
    content_md5
FROM opened_snapshots
LEFT JOIN (SELECT object_path, count(*) AS found FROM slot_objects GROUP BY ALL) USING (object_path)
