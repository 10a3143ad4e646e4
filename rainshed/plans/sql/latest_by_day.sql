-- For each run day, the path of each key's latest snapshot up to that day.
SELECT run_day, arg_max(object_path, run_stamp) AS object_path
FROM (SELECT DISTINCT left(run_stamp, 8) AS run_day FROM stored_snapshots)
JOIN stored_snapshots ON left(run_stamp, 8) <= run_day
GROUP BY run_day, snapshot_key
