SELECT
    object_path, slot_no, adm4, adm1, adm2, adm3, provinsi, kotkab, kecamatan, desa,
    numbers[1] AS lat,
    numbers[2] AS lon,
    CASE
        WHEN regexp_full_match(instant, clock) THEN try_cast(instant || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(instant, clock || '(Z|[+-]\d\d:\d\d)') THEN try_cast(instant AS TIMESTAMPTZ)
    END AS datetime,
    clocks[1] AS local_datetime,
    numbers[3] AS t,
    wholes[6] AS tcc,
    numbers[4] AS tp,
    wholes[7] AS weather,
    slot ->> 'weather_desc' AS weather_desc,
    slot ->> 'weather_desc_en' AS weather_desc_en,
    wholes[8] AS wd_deg,
    slot ->> 'wd' AS wd,
    slot ->> 'wd_to' AS wd_to,
    numbers[5] AS ws,
    wholes[9] AS hu,
    wholes[10] AS vs,
    slot ->> 'vs_text' AS vs_text,
    clocks[2] AS analysis_date
FROM (
    SELECT
        *,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?' AS clock,
        [
            CASE
                WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE)
            END
            FOR x IN numerals
        ] AS numbers,
        [CASE WHEN x = floor(x) THEN try_cast(x AS BIGINT) END FOR x IN numbers] AS wholes,
        [CASE WHEN regexp_full_match(x, clock) THEN try_cast(x AS TIMESTAMP) END FOR x IN clock_texts] AS clocks
    FROM slot_texts
)
