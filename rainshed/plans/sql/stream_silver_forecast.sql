SELECT adm4, datetime, local_datetime, kotkab, desa, weather, t, hu, ws, tp, run_stamp
FROM stamped_forecasts
