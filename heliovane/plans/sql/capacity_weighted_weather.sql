-- The grid's measures times the capacity that they act on.
SELECT
    province, city, date_time,
    coalesce(wind_capacity, 0) AS wind_capacity,
    coalesce(solar_capacity, 0) AS solar_capacity,
    temperature_2m * coalesce(solar_capacity, 0) AS temperature_2m_capa_w,
    apparent_temperature * coalesce(solar_capacity, 0) AS apparent_temperature_capa_w,
    humidity * coalesce(solar_capacity, 0) AS humidity_capa_w,
    pressure_surface * coalesce(wind_capacity, 0) AS pressure_surface_capa_w,
    cloudcover * coalesce(solar_capacity, 0) AS cloudcover_capa_w,
    windspeed_10m * coalesce(wind_capacity, 0) AS windspeed_10m_capa_w,
    windspeed_100m * coalesce(wind_capacity, 0) AS windspeed_100m_capa_w,
    windspeed_200m * coalesce(wind_capacity, 0) AS windspeed_200m_capa_w,
    shortwave_radiation_instant * coalesce(solar_capacity, 0) AS shortwave_radiation_instant_capa_w
FROM site_weather_grid
JOIN sites USING (province, city)
