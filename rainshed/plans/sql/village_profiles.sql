-- The profile that speaks for each village.
SELECT adm4, populasi, area_km2
FROM silver_profile_build
QUALIFY row_number() OVER (PARTITION BY adm4 ORDER BY entity_id) = 1
