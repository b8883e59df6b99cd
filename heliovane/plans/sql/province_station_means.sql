-- Each province's null-skipping mean over its stations, before any repair.
SELECT
    province, date_time,
    count(*) AS n_stations,
    max(version) AS version,
    first(version_diff ORDER BY version DESC, version_diff DESC NULLS LAST) AS version_diff,
    avg(temperature_2m) AS temperature_2m,
    avg(apparent_temperature) AS apparent_temperature,
    avg(humidity) AS humidity,
    avg(precipitation_instant) AS precipitation_instant,
    avg(cloudcover) AS cloudcover,
    avg(windspeed_10m) AS windspeed_10m,
    avg(windspeed_100m) AS windspeed_100m,
    avg(windspeed_200m) AS windspeed_200m,
    avg(shortwave_radiation_instant) AS shortwave_radiation_instant
FROM configured_stations
GROUP BY province, date_time
