-- Leaves out content_md5, whose value depends on the hash function.
-- substitute: all_bindings = extracted_bindings
SELECT * EXCLUDE (binding_id), count(*) OVER () AS row_count
FROM bindings_flatten
