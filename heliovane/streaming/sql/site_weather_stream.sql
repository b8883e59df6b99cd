-- The stream ends at the batch job's city means.
SELECT
    province, city, date_time, n_stations, version,
    temperature_2m, cloudcover, windspeed_100m, windspeed_200m, shortwave_radiation_instant
FROM site_weather_mean
