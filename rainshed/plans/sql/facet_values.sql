SELECT 'kabupaten' AS facet, kabupaten AS facet_value FROM village_names
UNION SELECT 'deskripsi', deskripsi FROM weather_codes
UNION SELECT 'tanggal', tanggal FROM dim_time_build
ORDER BY facet, facet_value
