-- The last revision within each morning issue of the long-range feed.
SELECT
    station_code, version, date_time, ingest_id, version_diff, province, city,
    coalesce(version_diff BETWEEN 5 AND 20, false) AS ten_day,
    if(isfinite(temperature_2m), nullif(temperature_2m, -999), NULL) AS temperature_2m,
    if(isfinite(humidity), nullif(humidity, -999), NULL) AS humidity,
    if(isfinite(cloudcover), nullif(cloudcover, -999), NULL) AS cloudcover,
    if(isfinite(windspeed_100m), nullif(windspeed_100m, -999), NULL) AS windspeed_100m,
    if(isfinite(windspeed_200m), nullif(windspeed_200m, -999), NULL) AS windspeed_200m,
    if(isfinite(winddir_100m), nullif(winddir_100m, -999), NULL) AS winddir_100m,
    if(isfinite(shortwave_radiation_instant), nullif(shortwave_radiation_instant, -999), NULL)
        AS shortwave_radiation_instant
FROM extended_forecasts
SEMI JOIN sites USING (province, city)
WHERE version::TIME = TIME '08:00:00'
QUALIFY row_number() OVER (
    PARTITION BY station_code, version, date_time ORDER BY update_time DESC NULLS LAST, ingest_id DESC
) = 1
