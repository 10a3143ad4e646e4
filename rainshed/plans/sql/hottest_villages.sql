SELECT
    nama_desa,
    kecamatan,
    kabupaten,
    count(*) AS jumlah_prakiraan,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    max(suhu) AS suhu_maks,
    min(suhu) AS suhu_min,
    round(avg(kelembaban)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kelembaban
FROM wide_facts
WHERE suhu IS NOT NULL
GROUP BY adm4, nama_desa, kecamatan, kabupaten
ORDER BY rata_suhu DESC, adm4
LIMIT 10
