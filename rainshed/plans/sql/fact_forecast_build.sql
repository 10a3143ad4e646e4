SELECT
    fact_id,
    wilayah_id,
    cuaca_id,
    waktu_id,
    t AS suhu,
    hu::DOUBLE AS kelembaban,
    ws AS kecepatan_angin,
    coalesce(wd, '') AS arah_angin
FROM (SELECT *, row_number() OVER (ORDER BY adm4, datetime) AS fact_id FROM slots_clean)
JOIN village_names USING (adm4)
JOIN weather_codes ON code = weather
JOIN dim_time_build ON dim_time_build.datetime = date_trunc('second', local_datetime)
