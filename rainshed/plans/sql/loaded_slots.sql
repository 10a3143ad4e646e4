-- The current slots after the first load, and after both.
SELECT *
FROM checked_slots, (VALUES (1), (2)) loads (load)
WHERE load = 2 OR received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY load, adm4, datetime ORDER BY run_ts DESC, slot_id) = 1
