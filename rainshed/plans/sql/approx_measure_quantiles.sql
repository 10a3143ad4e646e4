-- Leaves out the estimates.
SELECT kotkab, measure_name, count(*) AS n
FROM (
    UNPIVOT (SELECT kotkab, t, hu::DOUBLE AS hu, ws, tp FROM slots_clean)
    ON t, hu, ws, tp INTO NAME measure_name VALUE measured
)
GROUP BY ALL
