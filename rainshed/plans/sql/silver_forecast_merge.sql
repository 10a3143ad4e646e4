-- substitute: all_snapshots = snapshots_after_ingest
SELECT * FROM stamped_forecasts
