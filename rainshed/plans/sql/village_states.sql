-- Each row's view of its village.
SELECT
    adm4,
    run_ts,
    slot_id,
    received_at,
    {
        'desa': desa,
        'kecamatan': kecamatan,
        'kotkab': kotkab,
        'lat': CASE WHEN NOT isnan(lat) THEN lat END,
        'lon': CASE WHEN NOT isnan(lon) THEN lon END
    } AS state
FROM forecast_slots
WHERE adm4 <> ''
