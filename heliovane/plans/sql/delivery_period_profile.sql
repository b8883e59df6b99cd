-- Each city's mean per time of day over the ten-day period and the month after each issue.
WITH cities AS (
    SELECT
        province, city, version, date_time AS valid_time,
        date_trunc('month', version)::DATE AS month_start,
        last_day(version) AS month_end,
        sum(temperature_2m) / count(*) AS temperature_2m,
        sum(humidity) / count(*) AS humidity,
        sum(cloudcover) / count(*) AS cloudcover,
        sum(windspeed_100m) / count(*) AS windspeed_100m,
        sum(windspeed_200m) / count(*) AS windspeed_200m,
        sum(shortwave_radiation_instant) / count(*) AS shortwave_radiation_instant
    FROM forecast_by_issue
    GROUP BY province, city, version, date_time
), periods AS (
    SELECT *, 'month' AS task, month_end + 1 AS period_start, last_day(month_end + 1) AS period_end FROM cities
    UNION ALL
    SELECT *, 'ten_days', month_start + 10, month_start + 19 FROM cities WHERE day(version) < 10
    UNION ALL
    SELECT *, 'ten_days', month_start + 20, month_end FROM cities WHERE day(version) BETWEEN 10 AND 19
    UNION ALL
    SELECT *, 'ten_days', month_end + 1, month_end + 10 FROM cities WHERE day(version) >= 20
)
SELECT
    task, province, city, version, period_start + valid_time::TIME AS date_time, period_end,
    count(*) AS n_times,
    avg(temperature_2m) AS temperature_2m,
    avg(humidity) AS humidity,
    avg(cloudcover) AS cloudcover,
    avg(windspeed_100m) AS windspeed_100m,
    avg(windspeed_200m) AS windspeed_200m,
    avg(shortwave_radiation_instant) AS shortwave_radiation_instant
FROM periods
WHERE valid_time::DATE BETWEEN period_start AND period_end
GROUP BY ALL
