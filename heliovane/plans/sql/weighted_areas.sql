-- The latest pre-weighted forecast per time and area; an area is a technology, scope and name.
SELECT
    province, struct_pack(technology, meteo_scope, scope_name) AS area, date_time, version,
    if(isfinite(temperature_2m), nullif(temperature_2m, -999), NULL) AS temperature_2m,
    if(isfinite(apparent_temperature), nullif(apparent_temperature, -999), NULL) AS apparent_temperature,
    if(isfinite(humidity), nullif(humidity, -999), NULL) AS humidity,
    if(isfinite(precipitation_instant), nullif(precipitation_instant, -999), NULL) AS precipitation_instant,
    if(isfinite(cloudcover), nullif(cloudcover, -999), NULL) AS cloudcover,
    if(isfinite(windspeed_10m), nullif(windspeed_10m, -999), NULL) AS windspeed_10m,
    if(isfinite(windspeed_100m), nullif(windspeed_100m, -999), NULL) AS windspeed_100m,
    if(isfinite(windspeed_200m), nullif(windspeed_200m, -999), NULL) AS windspeed_200m,
    if(isfinite(shortwave_radiation_instant), nullif(shortwave_radiation_instant, -999), NULL)
        AS shortwave_radiation_instant
FROM weighted_forecasts
QUALIFY row_number() OVER (
    PARTITION BY province, area, date_time ORDER BY version DESC, update_time DESC NULLS LAST, ingest_id DESC
) = 1
