SELECT
    fact_id, adm4, nama_desa, kecamatan, kabupaten, provinsi, lat, lon, populasi, area_km2,
    kode_cuaca, deskripsi, kategori_risiko, datetime, tanggal, jam, hari,
    suhu, kelembaban, kecepatan_angin, arah_angin
FROM wide_facts
LEFT JOIN village_profiles USING (adm4)
