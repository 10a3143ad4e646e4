SELECT failed.*, fetch_responses.http_status AS last_http_status
FROM (
    SELECT
        run.adm4,
        attempts AS first_attempts,
        coalesce(min(attempt) - attempts, 3) AS second_attempts,
        coalesce(arg_min(answer.status, attempt), 'failed') AS status
    FROM forecast_fetch_run AS run
    LEFT JOIN final_answers AS answer
        ON answer.adm4 = run.adm4 AND attempt - attempts BETWEEN 1 AND 3
    WHERE run.status = 'failed' AND NOT starts_with(run.adm4, '#')
    GROUP BY run.adm4, attempts
) AS failed
LEFT JOIN fetch_responses
    ON fetch_responses.adm4 = failed.adm4 AND attempt = first_attempts + second_attempts
