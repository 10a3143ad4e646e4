-- Leaves out the model's prediction.
SELECT adm4, datetime, first_t, last_t AS final_t
FROM forecast_revisions
WHERE first_t IS NOT NULL AND last_t IS NOT NULL AND datetime >= TIMESTAMPTZ '2026-01-03 00:00:00+00'
