SELECT
    entity_id,
    any_value(COLUMNS(* EXCLUDE (entity_id, binding_id, pulled_at, kept)) ORDER BY binding_id)
FROM latest_bindings
WHERE kept
GROUP BY entity_id
