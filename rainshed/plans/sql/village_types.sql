SELECT DISTINCT entity_id, claim AS type_id
FROM entity_statements
WHERE property = 'type' AND claim IN ('Q9000000011', 'Q9000000012')
