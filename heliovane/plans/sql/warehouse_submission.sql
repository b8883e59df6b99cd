-- The stored forecasts in the warehouse's wide layout.
SELECT
    province, date_time, f.version AS data_version, TIMESTAMP '2025-05-16' AS version, version_diff,
    strftime(date_time, '%Y-%m-%d') AS info_date,
    replace(strftime(date_time + INTERVAL 15 MINUTE, '%H:%M'), '00:00', '24:00') AS info_time,
    round(new_energy_wind_pred, 4) AS realtime_new_energy_wind,
    round(new_energy_solar_pred, 4) AS realtime_new_energy_solar,
    round(new_energy_wind_pred + new_energy_solar_pred, 4) AS realtime_new_energy,
    'use_ahead' AS comment,
    TIMESTAMP '2025-05-16 09:00:00' AS update_time
FROM stored_forecasts f
