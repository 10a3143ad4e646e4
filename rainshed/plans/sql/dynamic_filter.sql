SELECT
    filter_name, fact_id, adm4, datetime AS local_datetime,
    kabupaten, kategori_risiko, deskripsi, suhu, tanggal
FROM (
    SELECT 'regency' AS filter_name, * FROM wide_facts
    WHERE kabupaten = 'Tirwalaksa' AND risky AND suhu >= 0
    UNION ALL
    SELECT 'day', * FROM wide_facts WHERE tanggal = '2025-12-30' AND deskripsi = 'Cerah Berawan'
    UNION ALL
    SELECT 'cool', * FROM wide_facts WHERE suhu BETWEEN 18 AND 20
)
