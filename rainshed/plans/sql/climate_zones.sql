-- Leaves out the zone.
SELECT adm4, avg(t) AS mean_t, avg(ws) AS mean_ws, avg(tp) AS mean_tp
FROM slots_clean
GROUP BY adm4
HAVING mean_t + mean_ws + mean_tp IS NOT NULL
