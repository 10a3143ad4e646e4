-- Leaves out the model's prediction.
SELECT entity_id, CASE WHEN populasi > 0 THEN populasi END AS actual
FROM profile_merge
WHERE actual IS NULL OR right(entity_id, 1) IN ('0', '1', '2')
