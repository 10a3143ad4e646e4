-- The pull that profiles are built from.
SELECT max(pulled_at) FROM profile_bindings
