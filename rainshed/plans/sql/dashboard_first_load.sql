SELECT
    kabupaten,
    count(*) AS jumlah_prakiraan,
    count(DISTINCT wilayah_id) AS jumlah_wilayah,
    round(avg(suhu)::DECIMAL(38, 10), 2)::DOUBLE AS rata_suhu,
    min(min(suhu)) OVER () AS lo,
    max(max(suhu)) OVER () AS hi,
    (sum(count(*)) OVER ())::BIGINT AS total_prakiraan,
    (sum(count(DISTINCT wilayah_id)) OVER ())::BIGINT AS total_wilayah,
    round((100 * sum(sum(risky::INT)) OVER () / total_prakiraan)::DECIMAL(38, 10), 1)::DOUBLE
        AS persen_risiko_tinggi
FROM wide_facts
WHERE suhu IS NOT NULL
GROUP BY kabupaten
ORDER BY jumlah_prakiraan DESC, kabupaten
LIMIT 100
