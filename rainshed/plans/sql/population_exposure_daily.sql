SELECT
    kabupaten,
    tanggal,
    count(*) AS villages,
    count(*) FILTER (at_risk) AS risky_villages,
    coalesce(sum(populasi) FILTER (at_risk AND populasi > 0), 0)::BIGINT AS exposed_people,
    count(*) FILTER (at_risk AND coalesce(populasi, 0) <= 0) AS unknown_villages
FROM (SELECT adm4, kabupaten, tanggal, bool_or(risky) AS at_risk FROM wide_facts GROUP BY ALL)
LEFT JOIN village_profiles USING (adm4)
GROUP BY ALL
