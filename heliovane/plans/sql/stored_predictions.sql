-- One row per stored forecast and technology; newest marks the last version of each time.
WITH marked AS (
    SELECT *, version = max(version) OVER (PARTITION BY province, date_time) AS newest FROM stored_forecasts
)
SELECT province, 'wind' AS technology, date_time, version, newest, new_energy_wind_pred AS predicted FROM marked
UNION ALL
SELECT province, 'solar', date_time, version, newest, new_energy_solar_pred FROM marked
