-- The recorded answers after which a client asks no more.
SELECT
    adm4,
    attempt,
    http_status,
    CASE
        WHEN http_status = 404 THEN 'failed'
        WHEN regexp_full_match(body, '\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|\{\s*\}|\[\s*\]|"")\s*')
            THEN 'failed'
        ELSE 'success'
    END AS status
FROM fetch_responses
WHERE http_status = 404 OR http_status = 200 AND json_valid(body)
