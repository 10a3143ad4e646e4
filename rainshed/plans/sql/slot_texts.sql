-- Each slot's fields and its document's location, as text.
SELECT
    object_path,
    slot_no,
    if(json_exists(lokasi, 'adm4'), lokasi ->> 'adm4', '') AS adm4,
    if(json_exists(lokasi, 'adm1'), lokasi ->> 'adm1', '') AS adm1,
    if(json_exists(lokasi, 'adm2'), lokasi ->> 'adm2', '') AS adm2,
    if(json_exists(lokasi, 'adm3'), lokasi ->> 'adm3', '') AS adm3,
    if(json_exists(lokasi, 'provinsi'), lokasi ->> 'provinsi', '') AS provinsi,
    if(json_exists(lokasi, 'kotkab'), lokasi ->> 'kotkab', '') AS kotkab,
    if(json_exists(lokasi, 'kecamatan'), lokasi ->> 'kecamatan', '') AS kecamatan,
    if(json_exists(lokasi, 'desa'), lokasi ->> 'desa', '') AS desa,
    json_extract_string(lokasi, ['lat', 'lon'])
        || json_extract_string(slot, ['t', 'tp', 'ws', 'tcc', 'weather', 'wd_deg', 'hu', 'vs']) AS numerals,
    slot ->> 'datetime' AS instant,
    json_extract_string(slot, ['local_datetime', 'analysis_date']) AS clock_texts,
    slot
FROM slot_objects
JOIN (
    SELECT object_path, coalesce(json_extract(payload, '$.lokasi'), '{}') AS lokasi FROM opened_snapshots
) USING (object_path)
