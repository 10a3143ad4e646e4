-- One row per village, slot and run.
SELECT *, coalesce(weather IN (60, 61, 63, 80, 95, 97), false) AS risky
FROM checked_slots
QUALIFY row_number() OVER (PARTITION BY adm4, datetime, run_ts ORDER BY slot_id) = 1
