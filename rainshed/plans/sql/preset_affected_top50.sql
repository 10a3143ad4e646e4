SELECT *
FROM affected_villages_by_district
ORDER BY jumlah_wilayah_terdampak DESC, kabupaten, kecamatan
LIMIT 50
