-- The stored wind forecasts in the chart store's layout.
SELECT
    province,
    strftime(f.date_time, '%Y-%m-%d %H:%M:%S') AS date_time,
    strftime(f.version, '%Y-%m-%d %H:%M:%S') AS version,
    meteo_source AS source,
    new_energy_wind_pred,
    '20250516-090000' AS model_version,
    strftime(f.date_time, '%Y-%m-%d') AS info_date,
    strftime(f.date_time + INTERVAL 15 MINUTE, '%H:%M') AS info_time,
    '2025-05-16 09:00:00' AS update_time
FROM stored_forecasts f
