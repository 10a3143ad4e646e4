SELECT DISTINCT entity_id, claim AS parent
FROM entity_statements
WHERE property = 'parent' AND claim IS NOT NULL
