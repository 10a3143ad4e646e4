SELECT
    grouping(kabupaten) = 0 AS by_regency,
    grouping(kategori_risiko) = 0 AS by_risk,
    grouping(tanggal) = 0 AS by_date,
    kabupaten,
    kategori_risiko,
    tanggal,
    count(*) AS facts,
    count(DISTINCT wilayah_id) AS villages,
    avg(suhu) AS mean_suhu
FROM wide_facts
GROUP BY CUBE (kabupaten, kategori_risiko, tanggal)
HAVING count(*) > 0
