SELECT
    column_name,
    non_null,
    100 * non_null / nullif(total_rows, 0) AS percent_non_null,
    total_rows,
    villages,
    first_datetime,
    last_datetime
FROM (
    UNPIVOT (
        SELECT
            count(COLUMNS(*)),
            count(*) AS total_rows,
            count(DISTINCT adm4) AS villages,
            min(datetime) AS first_datetime,
            max(datetime) AS last_datetime
        FROM slots_clean
    )
    ON COLUMNS(* EXCLUDE (total_rows, villages, first_datetime, last_datetime))
    INTO NAME column_name VALUE non_null
)
