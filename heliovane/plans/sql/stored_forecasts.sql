-- The forecast store with missing predictions as null.
SELECT * REPLACE (
    if(isfinite(new_energy_wind_pred), nullif(new_energy_wind_pred, -999), NULL) AS new_energy_wind_pred,
    if(isfinite(new_energy_solar_pred), nullif(new_energy_solar_pred, -999), NULL) AS new_energy_solar_pred
)
FROM power_forecasts
