-- The snapshots that Silver is built from.
SELECT * FROM stored_snapshots
