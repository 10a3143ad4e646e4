-- The bindings that are flattened.
SELECT * FROM profile_bindings
