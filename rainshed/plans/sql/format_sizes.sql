-- Leaves out the sizes, which can only be measured.
SELECT 'json' AS storage, count(*) AS row_count FROM latest_bindings
UNION ALL
SELECT unnest(['parquet', 'versioned']), count(*) FROM profile_merge
