-- Each city's mean per time of day over each issue's complete ten-day and monthly window.
WITH tasks AS (
    SELECT *, 'month' AS task, version + INTERVAL 232 HOUR AS opens, 720 AS n_hours FROM forecast_by_issue
    UNION ALL
    SELECT *, 'ten_days', version + INTERVAL 160 HOUR, 240 FROM forecast_by_issue WHERE ten_day
), cities AS (
    SELECT
        task, province, city, version, opens, date_time AS valid_time,
        sum(temperature_2m) / count(*) AS temperature_2m,
        sum(humidity) / count(*) AS humidity,
        sum(cloudcover) / count(*) AS cloudcover,
        sum(windspeed_100m) / count(*) AS windspeed_100m,
        sum(windspeed_200m) / count(*) AS windspeed_200m,
        sum(shortwave_radiation_instant) / count(*) AS shortwave_radiation_instant
    FROM tasks
    WHERE date_time >= opens AND date_time < opens + to_hours(n_hours)
    GROUP BY task, province, city, version, opens, n_hours, date_time
    QUALIFY count(*) OVER (PARTITION BY task, province, city, version) >= n_hours / 6
)
SELECT
    task, province, city, version, opens::DATE + valid_time::TIME AS date_time,
    count(*) AS n_times,
    avg(temperature_2m) AS temperature_2m,
    avg(humidity) AS humidity,
    avg(cloudcover) AS cloudcover,
    avg(windspeed_100m) AS windspeed_100m,
    avg(windspeed_200m) AS windspeed_200m,
    avg(shortwave_radiation_instant) AS shortwave_radiation_instant
FROM cities
GROUP BY ALL
