SELECT
    admin_level,
    array_to_string(segments[:admin_level], '.') AS area_code,
    CASE WHEN admin_level > 1 THEN array_to_string(segments[:admin_level - 1], '.') END AS parent_code,
    count(*) AS slots,
    count(*) FILTER (risky) AS risky_slots,
    count(DISTINCT adm4) AS villages,
    count(DISTINCT adm4) FILTER (risky) AS risky_villages,
    risky_slots / slots AS risky_share,
    rank() OVER (PARTITION BY admin_level, parent_code ORDER BY risky_share DESC)::INT AS sibling_rank
FROM (
    SELECT adm4, risky, string_split(adm4, '.') AS segments, unnest([1, 2, 3, 4]) AS admin_level
    FROM rated_slots
)
WHERE len(segments) = 4
GROUP BY admin_level, area_code, parent_code
