SELECT cuaca_id, kode_cuaca, deskripsi, kategori_risiko, count(adm4) AS slots
FROM weather_codes
LEFT JOIN slots_clean ON code = weather
GROUP BY ALL
