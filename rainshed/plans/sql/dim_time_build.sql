SELECT
    row_number() OVER (ORDER BY datetime)::INT AS waktu_id,
    datetime,
    strftime(datetime, '%Y-%m-%d') AS tanggal,
    hour(datetime)::INT AS jam,
    ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(datetime)] AS hari,
    month(datetime)::INT AS bulan,
    year(datetime)::INT AS tahun
FROM (SELECT DISTINCT local_datetime AS datetime FROM slots_clean WHERE local_datetime IS NOT NULL)
