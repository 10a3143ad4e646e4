SELECT snapshot_key, adm4, names[1] AS village, names[2] AS district, degrees[1] AS lat, degrees[2] AS lon
FROM (
    SELECT
        snapshot_key,
        json_extract_string(payload, '$.lokasi.adm4') AS adm4,
        [
            lower(regexp_replace(coalesce(x, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            FOR x IN json_extract_string(payload, ['$.lokasi.desa', '$.lokasi.kecamatan'])
        ] AS names,
        [
            CASE
                WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE)
            END
            FOR x IN json_extract_string(payload, ['$.lokasi.lat', '$.lokasi.lon'])
        ] AS degrees
    FROM opened_snapshots
    WHERE is_latest
)
WHERE adm4 <> ''
