SELECT
    kabupaten,
    kecamatan,
    count(DISTINCT wilayah_id) AS jumlah_wilayah_terdampak,
    round(avg(kecepatan_angin)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kecepatan_angin,
    max(kecepatan_angin) AS angin_maks
FROM wide_facts
WHERE risky
GROUP BY kabupaten, kecamatan
ORDER BY jumlah_wilayah_terdampak DESC
