SELECT there.entity_id, min(back.entity_id) AS group_id, count(*) AS group_size
FROM ancestry AS there
JOIN ancestry AS back ON back.entity_id = there.ancestor_id AND back.ancestor_id = there.entity_id
GROUP BY there.entity_id
