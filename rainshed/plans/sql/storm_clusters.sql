WITH RECURSIVE storms AS (
    SELECT datetime, adm4, lat, lon FROM slots_clean WHERE weather IN (95, 97)
), links AS (
    SELECT datetime, a.adm4 AS here, b.adm4 AS there
    FROM storms AS a
    JOIN storms AS b USING (datetime)
    WHERE (a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)
        <= 0.05::DOUBLE * 0.05::DOUBLE
), reached AS (
    SELECT datetime, adm4, adm4 AS here FROM storms
    UNION
    SELECT datetime, adm4, there FROM reached JOIN links USING (datetime, here)
)
SELECT datetime, adm4, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
