-- The Silver forecasts with their risk, where the code is known.
SELECT slots_clean.*, cuaca_id, deskripsi, kategori_risiko, score, coalesce(risky, false) AS risky
FROM slots_clean
LEFT JOIN weather_codes ON code = weather
