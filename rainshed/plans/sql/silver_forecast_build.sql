SELECT * EXCLUDE (run_stamp) FROM stamped_forecasts
