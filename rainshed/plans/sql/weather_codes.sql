SELECT
    *,
    code::VARCHAR AS kode_cuaca,
    ['Rendah', 'Sedang', 'Tinggi', 'Ekstrem'][score] AS kategori_risiko,
    score >= 3 AS risky
FROM (
    VALUES
        (1, 0, 'Cerah', 1),
        (2, 1, 'Cerah Berawan', 1),
        (3, 2, 'Cerah Berawan', 1),
        (4, 3, 'Berawan', 2),
        (5, 4, 'Berawan Tebal', 2),
        (6, 5, 'Udara Kabur', 2),
        (7, 10, 'Asap', 2),
        (8, 45, 'Berkabut', 2),
        (9, 60, 'Hujan Ringan', 3),
        (10, 61, 'Hujan Sedang', 3),
        (11, 63, 'Hujan Lebat', 3),
        (12, 80, 'Hujan Lokal', 3),
        (13, 95, 'Hujan Petir', 4),
        (14, 97, 'Hujan Petir Lebat', 4)
) AS known (cuaca_id, code, deskripsi, score)
