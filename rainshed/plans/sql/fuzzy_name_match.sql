-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
SELECT
    entity_id,
    first(adm4 ORDER BY edits, adm4) AS adm4,
    min(edits)::INT AS edits,
    count(DISTINCT adm4) AS candidates
FROM (
    SELECT
        entity_id,
        adm4,
        array_to_string(list_sort(list_distinct(string_split(p.village || m.village, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(p.village, letters, bytes), translate(m.village, letters, bytes)) AS edits
    FROM (FROM named_profiles ANTI JOIN location_master USING (village, district)) AS p
    JOIN location_master AS m USING (district)
    WHERE district <> '' AND p.village <> '' AND m.village <> ''
)
WHERE edits <= 2
GROUP BY entity_id
