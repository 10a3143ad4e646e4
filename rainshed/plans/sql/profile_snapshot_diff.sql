WITH pulls AS (
    SELECT pulled_at, lag(pulled_at) OVER (ORDER BY pulled_at) AS previous
    FROM (SELECT DISTINCT pulled_at FROM profile_bindings)
    QUALIFY previous IS NOT NULL
), contents AS (
    SELECT
        pulled_at,
        entity_id,
        list(DISTINCT json_array(nama_wilayah, tipe, parent_id, kecamatan, populasi, area_km2, lat, lon))
            AS held
    FROM bindings_flatten
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT pulls.pulled_at, entity_id, held FROM pulls JOIN contents ON contents.pulled_at = previous
), later AS (
    SELECT pulled_at, entity_id, held FROM pulls JOIN contents USING (pulled_at)
)
SELECT
    pulled_at,
    entity_id,
    CASE WHEN earlier.held IS NULL THEN 'added' WHEN later.held IS NULL THEN 'removed' ELSE 'edited' END
        AS change,
    len([x FOR x IN coalesce(later.held, []) IF x NOT IN coalesce(earlier.held, [])]) AS rows_added,
    len([x FOR x IN coalesce(earlier.held, []) IF x NOT IN coalesce(later.held, [])]) AS rows_removed
FROM earlier
FULL JOIN later USING (pulled_at, entity_id)
WHERE rows_added + rows_removed > 0
