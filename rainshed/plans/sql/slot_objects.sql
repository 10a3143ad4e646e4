-- The slot objects of the readable snapshots, numbered in document order.
SELECT
    object_path,
    slot,
    row_number() OVER (PARTITION BY object_path ORDER BY group_no, member_no)::INT AS slot_no
FROM (
    SELECT object_path, group_no, unnest(members) AS slot, generate_subscripts(members, 1) AS member_no
    FROM (
        SELECT *, if(json_type(item) = 'ARRAY', json_extract(item, '$[*]'), [item]) AS members
        FROM (
            SELECT object_path, unnest(items) AS item, generate_subscripts(items, 1) AS group_no
            FROM (
                SELECT object_path, json_extract(payload, '$.data[*].cuaca[*]') AS items
                FROM opened_snapshots
                WHERE readable
            )
        )
    )
)
WHERE json_type(slot) = 'OBJECT'
