-- Leaves out content_md5, whose value depends on how JSON is spelled canonically.
SELECT
    pending_keys.adm4,
    coalesce(arg_min(status, attempt), 'failed') AS status,
    coalesce(min(attempt), 3) AS attempts
FROM pending_keys
LEFT JOIN final_answers ON final_answers.adm4 = pending_keys.adm4 AND attempt BETWEEN 1 AND 3
GROUP BY ALL
UNION
SELECT adm4, 'skipped', 0 FROM code_list_scan ANTI JOIN pending_keys USING (adm4)
