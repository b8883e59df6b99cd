-- The solar features and label of each solar city at each complete time.
WITH lagged AS (
    SELECT
        *,
        shortwave_radiation_instant AS radiation,
        lag(shortwave_radiation_instant, 4) OVER w AS lag_4,
        lag(shortwave_radiation_instant, 12) OVER w AS lag_12
    FROM complete_grid
    WHERE solar_capacity > 0
    WINDOW w AS (PARTITION BY province, city ORDER BY date_time)
), terms AS (
    SELECT
        *,
        cloudcover * radiation AS cloudcover_x_shortwave,
        if(temperature_2m < 25, 0, temperature_2m - 25) AS temp_above_25,
        coalesce(first_value(lag_4 IGNORE NULLS) OVER onward, 0) AS rad_lag_1h,
        coalesce(first_value(lag_12 IGNORE NULLS) OVER onward, 0) AS rad_lag_3h,
        coalesce(first_value(radiation - lag_4 IGNORE NULLS) OVER onward, 0) AS rad_diff_1h,
        coalesce(first_value(radiation - lag_12 IGNORE NULLS) OVER onward, 0) AS rad_diff_3h
    FROM lagged
    WINDOW onward AS (PARTITION BY province, city ORDER BY date_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    province, city, date_time, version,
    temperature_2m, apparent_temperature, cloudcover, humidity, shortwave_radiation_instant,
    avg(cloudcover_x_shortwave) OVER moment AS cloudcover_x_shortwave,
    avg(temp_above_25) OVER moment AS temp_above_25,
    avg(rad_lag_1h) OVER moment AS rad_lag_1h,
    avg(rad_lag_3h) OVER moment AS rad_lag_3h,
    avg(rad_diff_1h) OVER moment AS rad_diff_1h,
    avg(rad_diff_3h) OVER moment AS rad_diff_3h,
    sin(2 * pi() * hour(date_time) / 24) AS hour_sin,
    cos(2 * pi() * hour(date_time) / 24) AS hour_cos,
    day(date_time)::INT AS day_of_month,
    ((hour(date_time) * 60 + minute(date_time)) // 15)::INT AS time_idx,
    power
FROM terms
LEFT JOIN (SELECT * FROM ahead_labels WHERE technology = 'solar') USING (province, date_time)
WINDOW moment AS (PARTITION BY province, date_time)
