-- The newest revision of each forecast among the good lines of all weather files.
SELECT
    station_code, date_time, version, object_key, line_number, update_time, province, city,
    temperature_2m, cloudcover, windspeed_100m, windspeed_200m, shortwave_radiation_instant
FROM weather_file_load
QUALIFY row_number() OVER (
    PARTITION BY station_code, date_time, version
    ORDER BY update_time DESC NULLS LAST, object_key DESC, line_number DESC
) = 1
