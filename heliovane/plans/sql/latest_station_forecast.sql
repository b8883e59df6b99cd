-- The newest issue, at its last revision, per station and time.
SELECT
    station_code, date_time, ingest_id, version, version_diff, update_time, province, city,
    temperature_2m, apparent_temperature, humidity, pressure_surface, precipitation_instant, cloudcover,
    windspeed_10m, windspeed_100m, windspeed_200m, shortwave_radiation_instant
FROM station_rows
QUALIFY row_number() OVER (
    PARTITION BY station_code, date_time ORDER BY version DESC, update_time DESC NULLS LAST, ingest_id DESC
) = 1
