SELECT adm4, datetime, received_at AS alerted_at, weather, received_at < datetime AS in_time, populasi
FROM checked_slots
LEFT JOIN village_profiles USING (adm4)
WHERE weather IN (95, 97)
QUALIFY row_number() OVER (PARTITION BY adm4, datetime ORDER BY received_at, slot_id) = 1
