SELECT *
FROM checked_slots
QUALIFY row_number() OVER (PARTITION BY adm4, datetime ORDER BY run_ts DESC, slot_id) = 1
