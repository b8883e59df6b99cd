-- The forecast store after the change log. A stored row counts as the first insert, and only what follows a key's last
-- insert or delete matters.
WITH events AS (
    SELECT province, date_time, version, NULL::BIGINT AS seq, 'insert' AS op, meteo_source,
        new_energy_wind_pred, new_energy_solar_pred
    FROM stored_forecasts
    UNION
    SELECT province, date_time, version, seq, op, NULL,
        if(op <> 'delete' AND isfinite(new_energy_wind_pred), nullif(new_energy_wind_pred, -999), NULL),
        if(op <> 'delete' AND isfinite(new_energy_solar_pred), nullif(new_energy_solar_pred, -999), NULL)
    FROM forecast_changes
    WHERE op IN ('insert', 'upsert', 'delete')
        AND province IS NOT NULL AND date_time IS NOT NULL AND version IS NOT NULL
), since_reset AS (
    SELECT * FROM events
    QUALIFY count(*) FILTER (op <> 'upsert') OVER (
        PARTITION BY province, date_time, version ORDER BY seq NULLS FIRST
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) = 0
)
SELECT
    province, date_time, version,
    max(meteo_source) AS meteo_source,
    any_value(new_energy_wind_pred ORDER BY seq DESC NULLS LAST) AS new_energy_wind_pred,
    any_value(new_energy_solar_pred ORDER BY seq DESC NULLS LAST) AS new_energy_solar_pred,
    max(seq) AS last_seq
FROM since_reset
GROUP BY province, date_time, version
HAVING first(op ORDER BY seq DESC NULLS LAST) <> 'delete'
