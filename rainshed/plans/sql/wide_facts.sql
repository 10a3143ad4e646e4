SELECT *
FROM fact_forecast_build
JOIN village_names USING (wilayah_id)
JOIN weather_codes USING (cuaca_id)
JOIN dim_time_build USING (waktu_id)
