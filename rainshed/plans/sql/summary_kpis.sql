SELECT
    filter_name,
    count(fact_id) AS total_prakiraan,
    count(DISTINCT wilayah_id) AS total_wilayah,
    round(avg(suhu)::DECIMAL(38, 10), 1)::DOUBLE AS rata_suhu,
    round((100 * avg(risky::INT))::DECIMAL(38, 10), 1)::DOUBLE AS persen_risiko_tinggi
FROM (VALUES ('all'), ('regency'), ('warm_day'), ('none')) AS filters (filter_name)
LEFT JOIN wide_facts ON CASE filter_name
    WHEN 'all' THEN true
    WHEN 'regency' THEN kabupaten = 'Tirwalaksa'
    WHEN 'warm_day' THEN tanggal = '2025-12-30' AND suhu >= 28
    ELSE suhu >= 60
END
GROUP BY filter_name
