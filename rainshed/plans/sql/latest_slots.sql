-- The flattened slots of each key's latest snapshot.
SELECT forecast_flatten.*, run_stamp, coalesce(adm4 <> '' AND datetime IS NOT NULL, false) AS keyed
FROM forecast_flatten
JOIN opened_snapshots USING (object_path)
WHERE is_latest
