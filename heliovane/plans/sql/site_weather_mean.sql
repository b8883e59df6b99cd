-- Each city's sum over its stations, divided by their number.
SELECT
    province, city, date_time,
    count(*) AS n_stations,
    max(version) AS version,
    first(version_diff ORDER BY version DESC, version_diff DESC NULLS LAST) AS version_diff,
    sum(temperature_2m) / count(*) AS temperature_2m,
    sum(apparent_temperature) / count(*) AS apparent_temperature,
    sum(humidity) / count(*) AS humidity,
    sum(pressure_surface) / count(*) AS pressure_surface,
    sum(precipitation_instant) / count(*) AS precipitation_instant,
    sum(cloudcover) / count(*) AS cloudcover,
    sum(windspeed_10m) / count(*) AS windspeed_10m,
    sum(windspeed_100m) / count(*) AS windspeed_100m,
    sum(windspeed_200m) / count(*) AS windspeed_200m,
    sum(shortwave_radiation_instant) / count(*) AS shortwave_radiation_instant
FROM configured_stations
GROUP BY province, city, date_time
