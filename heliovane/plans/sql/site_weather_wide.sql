-- One row per province and time that all its cities have from one issue and lead.
SELECT
    province, date_time, version, version_diff,
    list(city ORDER BY site_id) AS cities,
    list(windspeed_100m ORDER BY site_id) AS windspeed_100m,
    list(windspeed_200m ORDER BY site_id) AS windspeed_200m,
    list(temperature_2m ORDER BY site_id) AS temperature_2m,
    list(shortwave_radiation_instant ORDER BY site_id) AS shortwave_radiation_instant
FROM (SELECT *, count(DISTINCT city) OVER (PARTITION BY province) AS n_cities FROM site_weather_mean)
JOIN sites USING (province, city)
WHERE version_diff IS NOT NULL
GROUP BY province, date_time, version, version_diff
HAVING count(*) = max(n_cities)
