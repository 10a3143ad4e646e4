SELECT
    profile_merge.*,
    coalesce(only_namesake, nearest_namesake, match_nearest.adm4) AS adm4,
    CASE
        WHEN NOT EXISTS (FROM location_master) THEN 'no_master'
        WHEN only_namesake IS NOT NULL THEN 'exact'
        WHEN nearest_namesake IS NOT NULL THEN 'exact_coord'
        WHEN match_nearest.adm4 IS NOT NULL THEN 'coord'
        ELSE 'unmatched'
    END AS match_method
FROM profile_merge
LEFT JOIN (
    SELECT
        entity_id,
        CASE WHEN count(*) = 1 THEN min(adm4) END AS only_namesake,
        first(adm4 ORDER BY d2, adm4) FILTER (d2 IS NOT NULL) AS nearest_namesake
    FROM profile_distances
    WHERE namesake
    GROUP BY entity_id
) USING (entity_id)
LEFT JOIN match_nearest USING (entity_id)
