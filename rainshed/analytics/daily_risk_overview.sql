-- Facts, villages and the strongest wind per local day and risk level.
-- A village counts as populated if it has more people than the parameter min_population.
SELECT
    tanggal,
    kategori_risiko,
    count(*) AS facts,
    count(DISTINCT wilayah_id) AS villages,
    count(DISTINCT wilayah_id) FILTER (WHERE populasi > :min_population) AS populated_villages,
    max(kecepatan_angin) AS max_wind
FROM fact_forecast
JOIN dim_weather USING (cuaca_id)
JOIN dim_time USING (waktu_id)
JOIN dim_location USING (wilayah_id)
GROUP BY tanggal, kategori_risiko
ORDER BY tanggal, kategori_risiko;
