SELECT
    kabupaten,
    sum(DISTINCT populasi)::BIGINT AS total_populasi_terdampak,
    count(DISTINCT wilayah_id) AS jumlah_wilayah_terdampak,
    count(*) AS total_prakiraan_ekstrem,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    round(avg(kelembaban)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kelembaban
FROM wide_facts
LEFT JOIN village_profiles USING (adm4)
WHERE risky
GROUP BY kabupaten
ORDER BY total_populasi_terdampak DESC
