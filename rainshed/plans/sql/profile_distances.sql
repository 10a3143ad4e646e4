-- Each profile with every village that shares its name or lies within a tenth of a degree.
SELECT
    entity_id,
    adm4,
    p.village = m.village AND p.district = m.district AS namesake,
    (p.lat - m.lat) * (p.lat - m.lat) + (p.lon - m.lon) * (p.lon - m.lon) AS d2
FROM named_profiles AS p
JOIN location_master AS m ON p.village = m.village OR abs(p.lat - m.lat) < 0.1
