-- The province means with amounts interpolated by position, and amounts and percentages clamped.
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
)
SELECT
    province, date_time, n_stations, version, version_diff,
    max(y) FILTER (measure = 'temperature_2m') AS temperature_2m,
    max(y) FILTER (measure = 'apparent_temperature') AS apparent_temperature,
    max(y) FILTER (measure = 'humidity') AS humidity,
    max(y) FILTER (measure = 'precipitation_instant') AS precipitation_instant,
    max(y) FILTER (measure = 'cloudcover') AS cloudcover,
    max(y) FILTER (measure = 'windspeed_10m') AS windspeed_10m,
    max(y) FILTER (measure = 'windspeed_100m') AS windspeed_100m,
    max(y) FILTER (measure = 'windspeed_200m') AS windspeed_200m,
    max(y) FILTER (measure = 'shortwave_radiation_instant') AS shortwave_radiation_instant
FROM repaired
GROUP BY ALL
