SELECT
    binding_id,
    pulled_at,
    string_split(nullif(texts[1], ''), '/')[-1] AS entity_id,
    texts[2] AS nama_wilayah,
    texts[3] AS tipe,
    string_split(nullif(texts[4], ''), '/')[-1] AS parent_id,
    texts[5] AS kecamatan,
    CASE WHEN numbers[6] = floor(numbers[6]) THEN try_cast(numbers[6] AS BIGINT) END AS populasi,
    numbers[7] AS area_km2,
    numbers[8] AS lat,
    numbers[9] AS lon
FROM (
    SELECT
        *,
        CASE WHEN json_valid(binding) THEN binding END AS document,
        [
            CASE json_type(document, '$.' || variable || '.value')
                WHEN 'VARCHAR' THEN json_extract_string(document, '$.' || variable || '.value')
            END
            FOR variable IN
                ['item', 'itemLabel', 'typeLabel', 'parent', 'parentLabel', 'pop', 'area', 'lat', 'lon']
        ] AS texts,
        [
            CASE
                WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE)
            END
            FOR x IN texts
        ] AS numbers
    FROM all_bindings
)
