-- substitute: all_snapshots = snapshots_after_ingest
-- substitute: slots_clean = silver_forecast_build
-- substitute: chosen_pull = last_stored_pull
SELECT
    kabupaten,
    villages,
    populasi,
    count(fact_id) AS facts,
    count(*) FILTER (risky) AS risky_facts,
    avg(suhu) AS mean_suhu
FROM (
    SELECT kabupaten, count(*) AS villages, sum(populasi)::BIGINT AS populasi
    FROM dim_location_build
    GROUP BY kabupaten
)
LEFT JOIN (SELECT kabupaten AS regency, fact_id, risky, suhu FROM wide_facts)
    ON regency IS NOT DISTINCT FROM kabupaten
GROUP BY ALL
