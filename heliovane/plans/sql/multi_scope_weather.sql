-- Station, city and province weather of the same issue and lead.
SELECT
    station_code, date_time, province, city, version, version_diff,
    s.windspeed_100m AS station_wind,
    c.windspeed_100m AS city_wind,
    p.windspeed_100m AS province_wind,
    s.temperature_2m AS station_temperature,
    c.temperature_2m AS city_temperature,
    p.temperature_2m AS province_temperature,
    s.shortwave_radiation_instant AS station_radiation,
    c.shortwave_radiation_instant AS city_radiation,
    p.shortwave_radiation_instant AS province_radiation
FROM latest_station_forecast s
JOIN site_weather_mean c USING (province, city, date_time, version, version_diff)
JOIN province_weather_mean p USING (province, date_time, version, version_diff)
