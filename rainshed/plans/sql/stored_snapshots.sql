SELECT
    object_path,
    split_part(object_path, '/', 2) AS snapshot_key,
    substr(split_part(object_path, '/', 3), 5, 16) AS run_stamp,
    body
FROM bronze_objects
WHERE regexp_full_match(object_path, 'forecast/[^/]+/raw_[0-9]{8}T[0-9]{6}Z\.json')
