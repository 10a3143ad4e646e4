-- Each village as its earliest clean slot describes it.
SELECT
    dense_rank() OVER (ORDER BY adm4)::INT AS wilayah_id,
    adm4, adm3, adm2, adm1, desa AS nama_desa, kecamatan, kotkab AS kabupaten, provinsi, lat, lon
FROM slots_clean
QUALIFY row_number() OVER (PARTITION BY adm4 ORDER BY datetime) = 1
