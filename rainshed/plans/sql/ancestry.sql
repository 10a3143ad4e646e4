-- Each entity with everything that it reaches through one or more links.
WITH RECURSIVE reached AS (
    SELECT entity_id, parent AS ancestor_id FROM parent_links
    UNION
    SELECT reached.entity_id, parent FROM reached JOIN parent_links ON parent_links.entity_id = ancestor_id
)
SELECT * FROM reached
