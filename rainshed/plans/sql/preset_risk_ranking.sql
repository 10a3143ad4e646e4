SELECT
    kabupaten,
    kecamatan,
    nama_desa,
    count(*) AS frekuensi_risiko,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    round(avg(kelembaban)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kelembaban,
    round(avg(kecepatan_angin)::DECIMAL(38, 10), 2)::DOUBLE AS rata_angin_ms
FROM wide_facts
WHERE risky
GROUP BY ALL
ORDER BY frekuensi_risiko DESC, kabupaten, kecamatan, nama_desa
LIMIT 20
