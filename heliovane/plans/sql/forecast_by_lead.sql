-- The last revision per station, time and lead day.
SELECT
    station_code, date_time, version_diff, ingest_id, version, update_time, province, city,
    temperature_2m, cloudcover, windspeed_100m, windspeed_200m, shortwave_radiation_instant
FROM station_rows
WHERE version_diff BETWEEN 0 AND 2
QUALIFY row_number() OVER (
    PARTITION BY station_code, date_time, version_diff ORDER BY update_time DESC NULLS LAST, ingest_id DESC
) = 1
