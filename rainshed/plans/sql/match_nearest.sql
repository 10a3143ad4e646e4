SELECT entity_id, first(adm4 ORDER BY d2, adm4) AS adm4, min(d2) AS d2, count(*) AS in_range
FROM profile_distances
WHERE d2 <= 0.05::DOUBLE * 0.05::DOUBLE
GROUP BY entity_id
