-- The graph's extract as one pull.
SELECT
    0 AS binding_id,
    TIMESTAMPTZ '2026-01-23 02:00:00+00' AS pulled_at,
    to_json({
        'item': {'value': item}, 'itemLabel': {'value': item_label}, 'typeLabel': {'value': type_label},
        'parent': {'value': parent}, 'parentLabel': {'value': parent_label},
        'pop': {'value': pop}, 'area': {'value': area},
        'lat': {'value': lat::VARCHAR}, 'lon': {'value': lon::VARCHAR}
    })::VARCHAR AS binding
FROM profile_extract
