SELECT
    tanggal,
    kategori_risiko,
    count(*) AS facts,
    count(DISTINCT adm4) AS villages,
    count(DISTINCT CASE WHEN populasi > 0 THEN adm4 END) AS populated_villages,
    max(kecepatan_angin) AS max_wind
FROM star_join
GROUP BY ALL
ORDER BY tanggal, kategori_risiko
