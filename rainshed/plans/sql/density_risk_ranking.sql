SELECT
    kabupaten,
    row_number() OVER (PARTITION BY kabupaten ORDER BY score DESC, adm4)::INT AS priority,
    adm4,
    nama_desa,
    risky_facts,
    score
FROM (
    SELECT *, risky_facts::DOUBLE * populasi / area_km2 AS score
    FROM (SELECT adm4, count(*) AS risky_facts FROM wide_facts WHERE risky GROUP BY adm4)
    JOIN dim_location_build USING (adm4)
    WHERE populasi > 0 AND area_km2 > 0
)
QUALIFY priority <= 10
