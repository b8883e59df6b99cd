-- The rise of each running total from row to row.
SELECT
    province, technology, meteo_scope, scope_name, version, date_time,
    epoch(date_time - lag(date_time) OVER w) / 3600 AS step_hours,
    total_precipitation - lag(total_precipitation, 1, 0) OVER w AS precipitation_step,
    (shortwave_radiation - lag(shortwave_radiation, 1, 0) OVER w) / 3600 AS radiation_step
FROM weighted_runs
WINDOW w AS (PARTITION BY province, technology, meteo_scope, scope_name, version ORDER BY date_time)
