WITH names AS (
    SELECT entity_id AS id, first(label ORDER BY lang = 'en') AS label
    FROM entity_labels
    WHERE lang IN ('id', 'en')
    GROUP BY entity_id
), stated AS (
    SELECT DISTINCT entity_id, property, claim FROM entity_statements WHERE claim IS NOT NULL
)
SELECT
    entity_id AS item,
    coalesce((SELECT label FROM names WHERE id = entity_id), entity_id) AS item_label,
    type_id,
    coalesce((SELECT label FROM names WHERE id = type_id), type_id) AS type_label,
    parent,
    coalesce((SELECT label FROM names WHERE id = parent), parent) AS parent_label,
    pop,
    area,
    lat,
    lon
FROM village_types
LEFT JOIN parent_links USING (entity_id)
LEFT JOIN (SELECT entity_id, claim AS pop FROM stated WHERE property = 'population') USING (entity_id)
LEFT JOIN (SELECT entity_id, claim AS area FROM stated WHERE property = 'area') USING (entity_id)
LEFT JOIN (
    SELECT DISTINCT entity_id, lat, lon
    FROM entity_statements
    WHERE property = 'coordinate' AND lat IS NOT NULL AND lon IS NOT NULL
) USING (entity_id)
WHERE entity_id IN (SELECT entity_id FROM hierarchy_closure)
