SELECT
    adm4, adm1, adm2, adm3, provinsi, kotkab, kecamatan, desa, lat, lon,
    datetime, local_datetime, t, tcc, tp, weather, weather_desc, weather_desc_en,
    wd_deg, wd, wd_to, ws, hu, vs, vs_text, analysis_date
FROM current_slots
