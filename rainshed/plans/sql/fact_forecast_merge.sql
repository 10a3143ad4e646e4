SELECT
    adm4,
    datetime,
    row_number() OVER (ORDER BY earlier IS NULL, adm4, datetime) AS fact_id,
    unnest(coalesce(later, earlier)),
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN later IS NULL THEN 'deleted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (
    SELECT adm4, datetime, first(fact) FILTER (load = 1) AS earlier, first(fact) FILTER (load = 2) AS later
    FROM (
        SELECT
            load,
            adm4,
            datetime,
            {
                'wilayah_id': wilayah_id, 'cuaca_id': cuaca_id, 'waktu_id': waktu_id, 'suhu': t,
                'kelembaban': hu::DOUBLE, 'kecepatan_angin': ws, 'arah_angin': coalesce(wd, '')
            } AS fact
        FROM loaded_slots
        JOIN dim_location_upsert USING (adm4)
        JOIN weather_codes ON code = weather
        JOIN (
            SELECT
                local_datetime AS known_time,
                min(load) AS known_from,
                row_number() OVER (ORDER BY min(load), local_datetime)::INT AS waktu_id
            FROM loaded_slots
            WHERE local_datetime IS NOT NULL
            GROUP BY local_datetime
        ) ON known_time = date_trunc('second', local_datetime) AND known_from <= load
    )
    GROUP BY adm4, datetime
)
