SELECT
    match_method,
    count(*) AS profiles,
    count(DISTINCT adm4) AS villages,
    100 * count(*) / sum(count(*)) OVER () AS percent_of_profiles,
    100 * sum(count(adm4)) OVER () / sum(count(*)) OVER () AS percent_matched
FROM silver_profile_build
GROUP BY match_method
