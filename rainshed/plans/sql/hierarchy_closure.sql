WITH RECURSIVE levels (entity_id, depth, via) USING KEY (entity_id) AS (
    SELECT 'Q9000000001', 0, NULL::VARCHAR
    UNION ALL
    SELECT link.entity_id, min(depth) + 1, min(parent)
    FROM levels
    JOIN parent_links AS link ON parent = levels.entity_id
    WHERE link.entity_id NOT IN (SELECT entity_id FROM recurring.levels)
    GROUP BY link.entity_id
)
SELECT *, entity_id IN (SELECT entity_id FROM village_types) AS is_village FROM levels
