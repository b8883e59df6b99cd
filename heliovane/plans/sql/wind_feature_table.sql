-- The wind features and label of each wind city at each complete time.
WITH zones AS (
    SELECT
        province, date_time,
        avg(windspeed_100m) FILTER (wind_zone = 'north') AS north_mean,
        avg(windspeed_100m) FILTER (wind_zone = 'south') AS south_mean
    FROM complete_grid
    GROUP BY province, date_time
), partners AS (
    SELECT province, city AS paired_city, date_time, windspeed_100m AS paired_speed FROM complete_grid
)
SELECT
    province, city, date_time, version, windspeed_100m, windspeed_200m,
    windspeed_100m - paired_speed AS pair_diff,
    north_mean, south_mean,
    sin(2 * pi() * hour(date_time) / 24) AS hour_sin,
    cos(2 * pi() * hour(date_time) / 24) AS hour_cos,
    sin(2 * pi() * month(date_time) / 12) AS month_sin,
    cos(2 * pi() * month(date_time) / 12) AS month_cos,
    sin(2 * pi() * minute(date_time) / 60) AS minute_sin,
    cos(2 * pi() * minute(date_time) / 60) AS minute_cos,
    day(date_time)::INT AS day_of_month,
    ((hour(date_time) * 60 + minute(date_time)) // 15)::INT AS time_idx,
    power
FROM complete_grid
JOIN zones USING (province, date_time)
LEFT JOIN partners USING (province, paired_city, date_time)
LEFT JOIN wind_labels USING (province, date_time)
WHERE wind_capacity > 0
