WITH RECURSIVE nested (object_path, run_stamp, json_path, value) AS (
    SELECT object_path, run_stamp, '$', payload::JSON FROM opened_snapshots WHERE payload IS NOT NULL
    UNION ALL
    SELECT
        object_path,
        run_stamp,
        json_path || if(json_type(nested.value) = 'ARRAY', '[]', '.' || member.key),
        coalesce(member.value, 'null'::JSON)
    FROM nested, json_each(nested.value) member
    WHERE json_type(nested.value) IN ('ARRAY', 'OBJECT')
)
SELECT
    json_path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT object_path) AS snapshots,
    min(run_stamp) AS first_stamp,
    max(run_stamp) AS last_stamp
FROM nested
GROUP BY ALL
