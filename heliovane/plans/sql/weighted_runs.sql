-- The last revision of each time in each pre-weighted forecast run.
SELECT
    province, technology, meteo_scope, scope_name, version, date_time, version_diff, coordinate,
    if(isfinite(temperature_2m), nullif(temperature_2m, -999), NULL) AS temperature_2m,
    if(isfinite(humidity), nullif(humidity, -999), NULL) AS humidity,
    if(isfinite(cloudcover), nullif(cloudcover, -999), NULL) AS cloudcover,
    if(isfinite(windspeed_100m), nullif(windspeed_100m, -999), NULL) AS windspeed_100m,
    if(isfinite(shortwave_radiation_instant), nullif(shortwave_radiation_instant, -999), NULL)
        AS shortwave_radiation_instant,
    if(isfinite(total_precipitation), nullif(total_precipitation, -999), NULL) AS total_precipitation,
    if(isfinite(shortwave_radiation), nullif(shortwave_radiation, -999), NULL) AS shortwave_radiation
FROM weighted_forecasts
QUALIFY row_number() OVER (
    PARTITION BY province, technology, meteo_scope, scope_name, version, date_time
    ORDER BY update_time DESC NULLS LAST, ingest_id DESC
) = 1
