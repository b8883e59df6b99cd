-- The newest forecast per lead day, with its last row repeated an hour later, on the quarter-hours.
WITH kept AS (
    SELECT * FROM stored_forecasts
    WHERE version_diff BETWEEN 0 AND 2
    QUALIFY version = max(version) OVER (PARTITION BY province, version_diff, date_time)
), prolonged AS (
    SELECT * FROM kept
    UNION ALL
    SELECT * REPLACE (date_time + INTERVAL 1 HOUR AS date_time)
    FROM (SELECT * FROM kept QUALIFY date_time = max(date_time) OVER (PARTITION BY province, version_diff))
), points AS (
    SELECT province, version_diff, date_time
    FROM (
        SELECT
            province, version_diff,
            min(date_time) AS first_time,
            unnest(generate_series(date_trunc('hour', min(date_time)), max(date_time), INTERVAL 15 MINUTE)) AS date_time
        FROM prolonged
        GROUP BY province, version_diff
    )
    WHERE date_time >= first_time
), long AS (
    SELECT * FROM prolonged UNPIVOT INCLUDE NULLS (y FOR measure IN (new_energy_wind_pred, new_energy_solar_pred))
), timeline AS (
    SELECT province, version_diff, measure, date_time, version, y, on_grid, if(y IS NULL, NULL, date_time) AS t
    FROM (SELECT *, true AS on_grid FROM points JOIN (SELECT DISTINCT province, measure FROM long) USING (province))
    FULL JOIN long USING (province, version_diff, measure, date_time)
), framed AS (
    SELECT
        province, version_diff, measure, date_time,
        last_value(version IGNORE NULLS) OVER w AS version,
        last_value(y IGNORE NULLS) OVER w AS y0,
        last_value(t IGNORE NULLS) OVER w AS t0,
        lead(y IGNORE NULLS) OVER w AS y1,
        lead(t IGNORE NULLS) OVER w AS t1
    FROM timeline
    WINDOW w AS (PARTITION BY province, version_diff, measure ORDER BY date_time)
    QUALIFY on_grid
), blended AS (
    SELECT *, coalesce(y0 + (y1 - y0) * (epoch(date_time - t0) / epoch(t1 - t0)), y0) AS y FROM framed
)
SELECT
    province, version_diff, date_time, version,
    max(y) FILTER (measure = 'new_energy_wind_pred') AS new_energy_wind_pred,
    max(y) FILTER (measure = 'new_energy_solar_pred') AS new_energy_solar_pred
FROM blended
GROUP BY ALL
