SELECT
    ancestor_id,
    count(*) AS villages,
    count(people) AS with_population,
    sum(people)::BIGINT AS population
FROM ancestry
SEMI JOIN village_types USING (entity_id)
LEFT JOIN (
    SELECT entity_id, max(try_cast(number AS BIGINT)) AS people
    FROM (SELECT *, try_cast(claim AS DOUBLE) AS number FROM entity_statements)
    WHERE property = 'population'
        AND regexp_full_match(claim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND number > 0
        AND number = floor(number)
    GROUP BY entity_id
) USING (entity_id)
WHERE ancestor_id <> entity_id
GROUP BY ancestor_id
