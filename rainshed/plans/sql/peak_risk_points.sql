SELECT
    wilayah_id, nama_desa, kecamatan, kabupaten, lat, lon,
    count(*) AS jumlah_prakiraan,
    max(score) AS skor_maks,
    last(kategori_risiko ORDER BY score) AS risiko_tertinggi
FROM wide_facts
WHERE tanggal = '2025-12-30' AND lat IS NOT NULL
GROUP BY ALL
