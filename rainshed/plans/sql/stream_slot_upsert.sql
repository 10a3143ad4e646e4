SELECT adm4, datetime, slot_id, run_ts, weather, t, hu, ws, tp FROM current_slots
