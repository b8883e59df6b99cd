-- The station feed with missing measures as null.
SELECT
    ingest_id, station_code, province, city, date_time, version, version_diff, update_time,
    if(isfinite(temperature_2m), nullif(temperature_2m, -999), NULL) AS temperature_2m,
    if(isfinite(apparent_temperature), nullif(apparent_temperature, -999), NULL) AS apparent_temperature,
    if(isfinite(humidity), nullif(humidity, -999), NULL) AS humidity,
    if(isfinite(pressure_surface), nullif(pressure_surface, -999), NULL) AS pressure_surface,
    if(isfinite(precipitation_instant), nullif(precipitation_instant, -999), NULL) AS precipitation_instant,
    if(isfinite(cloudcover), nullif(cloudcover, -999), NULL) AS cloudcover,
    if(isfinite(windspeed_10m), nullif(windspeed_10m, -999), NULL) AS windspeed_10m,
    if(isfinite(windspeed_100m), nullif(windspeed_100m, -999), NULL) AS windspeed_100m,
    if(isfinite(windspeed_200m), nullif(windspeed_200m, -999), NULL) AS windspeed_200m,
    if(isfinite(shortwave_radiation_instant), nullif(shortwave_radiation_instant, -999), NULL)
        AS shortwave_radiation_instant
FROM station_forecasts
