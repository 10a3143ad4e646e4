-- Leaves out size_bytes, which can only be measured.
SELECT
    'dim_location' AS table_name,
    count(*) AS row_count,
    13 AS column_count,
    max(wilayah_id)::BIGINT AS max_id
FROM village_names
UNION ALL SELECT 'dim_weather', count(*), 4, max(cuaca_id) FROM weather_codes
UNION ALL SELECT 'dim_time', count(*), 7, max(waktu_id) FROM dim_time_build
UNION ALL SELECT 'fact_forecast', count(*), 8, max(fact_id) FROM fact_forecast_build
