UNPIVOT (
    SELECT
        count(*) AS slots_read,
        count(*) FILTER (NOT keyed) AS missing_key,
        count(*) FILTER (keyed AND (t < -5 OR t > 55)) AS t_nulled,
        count(*) FILTER (keyed AND (hu < 0 OR hu > 100)) AS hu_nulled,
        count(*) FILTER (keyed AND ws < 0) AS ws_nulled,
        count(*) FILTER (keyed AND tp < 0) AS tp_nulled,
        count(*) FILTER (keyed) - (SELECT count(*) FROM stamped_forecasts) AS duplicates,
        (SELECT count(*) FROM stamped_forecasts) AS slots_kept,
        (SELECT count(*) FROM latest_bindings) AS bindings_read,
        (SELECT count(*) FROM latest_bindings WHERE kept) AS bindings_kept,
        (SELECT count(*) FROM profile_merge) AS profiles
    FROM latest_slots
) ON COLUMNS(*) INTO NAME metric VALUE n
