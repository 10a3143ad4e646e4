SELECT
    adm4,
    rated_slots.datetime,
    local_datetime,
    weather,
    cuaca_id IS NULL AS weather_missed,
    waktu_id IS NULL AS time_missed
FROM rated_slots
LEFT JOIN dim_time_build ON dim_time_build.datetime = date_trunc('second', local_datetime)
WHERE weather_missed OR time_missed
