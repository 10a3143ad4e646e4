-- The flattened bindings of the latest pull, marking those with an id and a real label.
SELECT
    *,
    entity_id IS NOT NULL AND NOT regexp_full_match(coalesce(nama_wilayah, ''), 'Q[0-9]+') AS kept
FROM bindings_flatten
WHERE pulled_at = (FROM chosen_pull)
