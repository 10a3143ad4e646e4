SELECT
    adm4,
    count(run_stamp) AS snapshots,
    max(run_stamp) AS latest_stamp,
    CASE
        WHEN latest_stamp IS NULL THEN 'missing'
        WHEN count(listed) = 0 THEN 'unlisted'
        WHEN left(latest_stamp, 8) < (SELECT left(max(run_stamp), 8) FROM stored_snapshots) THEN 'stale'
        ELSE 'current'
    END AS status
FROM (SELECT DISTINCT adm4, true AS listed FROM code_list_scan)
FULL JOIN (SELECT snapshot_key AS adm4, run_stamp FROM stored_snapshots) USING (adm4)
GROUP BY adm4
