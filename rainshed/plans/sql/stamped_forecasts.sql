-- The Silver forecasts of the latest snapshots, with the stamp that each row came from.
SELECT * EXCLUDE (object_path, slot_no, keyed) REPLACE (
    CASE WHEN t BETWEEN -5 AND 55 THEN t END AS t,
    CASE WHEN hu BETWEEN 0 AND 100 THEN hu END AS hu,
    CASE WHEN ws >= 0 THEN ws END AS ws,
    CASE WHEN tp >= 0 THEN tp END AS tp
)
FROM latest_slots
WHERE keyed
QUALIFY row_number() OVER (PARTITION BY adm4, datetime ORDER BY object_path, slot_no) = 1
