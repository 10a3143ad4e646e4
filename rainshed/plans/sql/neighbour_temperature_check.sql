SELECT a.adm4, a.datetime, a.t, median(b.t) AS median_t, count(*) AS neighbours
FROM slots_clean AS a
JOIN slots_clean AS b ON a.datetime = b.datetime AND a.adm4 <> b.adm4
WHERE b.t IS NOT NULL
    AND (a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)
        <= 0.05::DOUBLE * 0.05::DOUBLE
GROUP BY ALL
HAVING neighbours >= 3 AND abs(a.t - median_t) > 8
