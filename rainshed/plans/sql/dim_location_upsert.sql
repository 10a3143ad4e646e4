SELECT
    row_number() OVER (ORDER BY earlier IS NULL, adm4)::INT AS wilayah_id,
    adm4,
    latest.desa AS nama_desa,
    latest.kecamatan,
    latest.kotkab AS kabupaten,
    latest.lat,
    latest.lon,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM latest THEN 'updated' ELSE 'kept' END
        AS action
FROM (
    SELECT
        adm4,
        first(state ORDER BY run_ts DESC, slot_id) AS latest,
        first(state ORDER BY run_ts DESC, slot_id)
            FILTER (received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS earlier
    FROM village_states
    GROUP BY adm4
)
