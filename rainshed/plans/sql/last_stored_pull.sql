-- The latest pull whose bindings differ from those of the pull before it.
SELECT max(pulled_at)
FROM (
    SELECT pulled_at, list(leaves ORDER BY leaves) AS bag
    FROM (
        SELECT
            pulled_at,
            (
                SELECT string_agg(concat_ws(' ', fullkey, type, atom), ',' ORDER BY fullkey)
                FROM json_tree(if(json_valid(binding), binding, to_json(binding)::VARCHAR))
            ) AS leaves
        FROM profile_bindings
    )
    GROUP BY pulled_at
    QUALIFY bag IS DISTINCT FROM lag(bag) OVER (ORDER BY pulled_at)
)
