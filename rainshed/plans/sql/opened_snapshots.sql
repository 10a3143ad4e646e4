-- Each snapshot with its envelope and payload, and whether the payload is a usable document.
SELECT
    *,
    coalesce(
        json_type(payload) = 'OBJECT'
        AND coalesce(json_type(payload, '$.lokasi'), 'OBJECT') = 'OBJECT'
        AND coalesce(json_type(payload, '$.data'), 'ARRAY') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(payload, '$.data[*]'))
        AND list_has_all(['ARRAY'], json_type(payload, '$.data[*].cuaca')),
        false
    ) AS readable
FROM (
    SELECT
        object_path,
        snapshot_key,
        run_stamp,
        run_stamp = max(run_stamp) OVER (PARTITION BY snapshot_key) AS is_latest,
        CASE WHEN json_valid(body) THEN body END AS document,
        coalesce(json_exists(document, '$._metadata'), false) AS enveloped,
        CASE WHEN enveloped THEN json_extract(document, '$.data')::VARCHAR ELSE document END AS payload,
        CASE json_type(document, '$._metadata.operator_id')
            WHEN 'VARCHAR' THEN json_extract_string(document, '$._metadata.operator_id')
        END AS operator_id,
        CASE json_type(document, '$._metadata.content_md5')
            WHEN 'VARCHAR' THEN json_extract_string(document, '$._metadata.content_md5')
        END AS content_md5
    FROM all_snapshots
)
