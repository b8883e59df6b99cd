-- The province means on the quarter-hours, filled to their start, with calendar tag and labels.
WITH long AS (
    SELECT *, row_number() OVER (PARTITION BY province, measure ORDER BY date_time) AS i
    FROM province_station_means
    UNPIVOT INCLUDE NULLS (x FOR measure IN (
        temperature_2m, apparent_temperature, humidity, precipitation_instant, cloudcover, windspeed_10m,
        windspeed_100m, windspeed_200m, shortwave_radiation_instant
    ))
), anchored AS (
    SELECT
        *,
        lag(x IGNORE NULLS) OVER w AS x0,
        lag(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i0,
        lead(x IGNORE NULLS) OVER w AS x1,
        lead(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i1
    FROM long
    WINDOW w AS (PARTITION BY province, measure ORDER BY i)
), repaired AS (
    SELECT
        *,
        CASE
            WHEN measure IN ('humidity', 'cloudcover') THEN least(greatest(coalesce(x, 0), 0), 100)
            WHEN measure IN ('precipitation_instant', 'shortwave_radiation_instant')
                THEN greatest(coalesce(x, x0 + (x1 - x0) * (i - i0) / (i1 - i0), x0, 0), 0)
            ELSE x
        END AS y
    FROM anchored
), points AS (
    SELECT province, date_time
    FROM (
        SELECT
            province,
            min(date_time) AS first_time,
            unnest(generate_series(date_trunc('hour', min(date_time)), max(date_time), INTERVAL 15 MINUTE)) AS date_time
        FROM province_station_means
        GROUP BY province
    )
    WHERE date_time >= first_time
), timeline AS (
    SELECT province, measure, date_time, version, y, on_grid, if(y IS NULL, NULL, date_time) AS t
    FROM (SELECT *, true AS on_grid FROM points JOIN (SELECT DISTINCT province, measure FROM repaired) USING (province))
    FULL JOIN repaired USING (province, measure, date_time)
), framed AS (
    SELECT
        province, measure, date_time,
        last_value(version IGNORE NULLS) OVER w AS version,
        last_value(y IGNORE NULLS) OVER w AS y0,
        last_value(t IGNORE NULLS) OVER w AS t0,
        lead(y IGNORE NULLS) OVER w AS y1,
        lead(t IGNORE NULLS) OVER w AS t1
    FROM timeline
    WINDOW w AS (PARTITION BY province, measure ORDER BY date_time)
    QUALIFY on_grid
), blended AS (
    SELECT *, coalesce(y0 + (y1 - y0) * (epoch(date_time - t0) / epoch(t1 - t0)), y0) AS y FROM framed
), filled AS (
    SELECT * REPLACE (coalesce(y, lead(y IGNORE NULLS) OVER w, 0) AS y)
    FROM blended
    WINDOW w AS (PARTITION BY province, measure ORDER BY date_time)
)
SELECT
    province, date_time, version,
    max(y) FILTER (measure = 'temperature_2m') AS temperature_2m,
    max(y) FILTER (measure = 'apparent_temperature') AS apparent_temperature,
    max(y) FILTER (measure = 'humidity') AS humidity,
    max(y) FILTER (measure = 'precipitation_instant') AS precipitation_instant,
    max(y) FILTER (measure = 'cloudcover') AS cloudcover,
    max(y) FILTER (measure = 'windspeed_10m') AS windspeed_10m,
    max(y) FILTER (measure = 'windspeed_100m') AS windspeed_100m,
    max(y) FILTER (measure = 'windspeed_200m') AS windspeed_200m,
    max(if(hour(date_time) < 6 OR hour(date_time) >= 20, 0, y))
        FILTER (measure = 'shortwave_radiation_instant') AS shortwave_radiation_instant,
    ((hour(date_time) * 60 + minute(date_time)) // 15)::INT AS time_idx,
    CASE
        WHEN day_off IS NULL THEN if(isodow(date_time) >= 6, 0, -1)
        WHEN NOT day_off THEN -1
        WHEN holiday_name IS NULL THEN 0
        ELSE list_position([
            'new_years_day', 'spring_festival', 'tomb_sweeping_day', 'labour_day',
            'dragon_boat_festival', 'mid_autumn_festival', 'national_day'
        ], holiday_name)
    END::INT AS holiday_tag,
    max(power) FILTER (technology = 'wind') AS wind_power,
    max(power) FILTER (technology = 'solar') AS solar_power
FROM filled
LEFT JOIN ahead_labels USING (province, date_time)
LEFT JOIN holidays ON holidays.info_date = date_time::DATE
GROUP BY ALL
