SELECT
    group_by,
    grup,
    count(*) AS jumlah_prakiraan,
    count(DISTINCT wilayah_id) AS jumlah_wilayah,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    round(avg(kelembaban)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kelembaban,
    round(avg(kecepatan_angin)::DECIMAL(38, 10), 2)::DOUBLE AS rata_angin
FROM (
    SELECT
        *,
        unnest(['kabupaten', 'kecamatan', 'nama_desa', 'deskripsi', 'kategori_risiko']) AS group_by,
        unnest([kabupaten, kecamatan, nama_desa, deskripsi, kategori_risiko]) AS grup
    FROM wide_facts
    WHERE score >= 2 AND suhu BETWEEN 20 AND 35
)
GROUP BY group_by, grup
QUALIFY row_number() OVER (PARTITION BY group_by ORDER BY jumlah_prakiraan DESC, grup) <= 100
ORDER BY group_by, jumlah_prakiraan DESC, grup
