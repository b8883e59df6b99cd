-- The grid at the times that all of a province's cities have, with each city's configuration.
SELECT *
FROM site_weather_grid
JOIN sites USING (province, city)
QUALIFY count(*) OVER (PARTITION BY province, date_time) = count(DISTINCT city) OVER (PARTITION BY province)
