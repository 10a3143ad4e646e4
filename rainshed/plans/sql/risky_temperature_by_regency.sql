SELECT
    kabupaten,
    count(*) AS jumlah_prakiraan,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    max(suhu) AS suhu_tertinggi,
    min(suhu) AS suhu_terendah,
    round(avg(kelembaban)::DECIMAL(38, 10), 1)::DOUBLE AS rata_kelembaban
FROM wide_facts
WHERE risky
GROUP BY kabupaten
ORDER BY rata_suhu DESC
