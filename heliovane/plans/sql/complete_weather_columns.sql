-- The gaps in each city's measures.
SELECT province, city, measure, count(*) AS n_rows, count(*) - count(x) AS n_missing, count(*) = count(x) AS kept
FROM site_weather_mean
UNPIVOT INCLUDE NULLS (x FOR measure IN (
    temperature_2m, apparent_temperature, humidity, pressure_surface, precipitation_instant, cloudcover,
    windspeed_10m, windspeed_100m, windspeed_200m, shortwave_radiation_instant
))
GROUP BY province, city, measure
