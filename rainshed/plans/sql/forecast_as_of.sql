SELECT adm4, datetime, run_ts, received_at, weather, t, hu, ws, tp
FROM checked_slots
WHERE epoch_us(datetime) - epoch_us(received_at) >= 86400000000
QUALIFY row_number() OVER (PARTITION BY adm4, datetime ORDER BY run_ts DESC, slot_id) = 1
