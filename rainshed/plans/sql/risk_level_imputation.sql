-- Leaves out the model's prediction.
SELECT adm4, datetime, kategori_risiko AS actual
FROM rated_slots
WHERE actual IS NULL OR day(timezone('UTC', datetime)) % 5 = 0
