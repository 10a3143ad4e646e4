SELECT
    adm4,
    count(*) AS profiles,
    count(*) FILTER (match_method <> 'coord') AS by_name,
    min(entity_id) AS chosen_entity_id,
    first(match_method ORDER BY entity_id) AS chosen_method,
    first(populasi ORDER BY entity_id) AS chosen_populasi,
    min(populasi) AS min_populasi,
    max(populasi) AS max_populasi
FROM silver_profile_build
WHERE adm4 IS NOT NULL
GROUP BY adm4
HAVING count(*) >= 2
