-- Each node's wind speed or radiation over time.
SELECT province, technology, city, date_time, if(technology = 'wind', windspeed_100m, shortwave_radiation_instant) AS x
FROM site_weather_grid
JOIN graph_nodes USING (province, city)
