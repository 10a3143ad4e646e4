SELECT
    kabupaten,
    count(*) AS villages,
    count(*) FILTER (populasi > 0) AS with_population,
    count(*) FILTER (area_km2 > 0) AS with_area,
    count(*) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS with_coordinates
FROM dim_location_build
GROUP BY kabupaten
