SELECT
    kabupaten,
    deskripsi AS kondisi_cuaca,
    kategori_risiko,
    count(*) AS frekuensi,
    round((100 * count(*) / sum(count(*)) OVER (PARTITION BY kabupaten))::DECIMAL(38, 10), 2)::DOUBLE
        AS persen_dari_kabupaten
FROM star_join
WHERE populasi > 0
GROUP BY kabupaten, deskripsi, kategori_risiko
ORDER BY kabupaten, frekuensi DESC
