-- Each wind city's lagged speeds, filled forward, then backward, then with 0.
WITH lags AS (
    SELECT *, lag(x, n) OVER (PARTITION BY province, city, measure, n ORDER BY date_time) AS raw
    FROM (
        SELECT province, city, date_time, measure, x, unnest([4, 12, 24, 36, 48, 72, 96]) AS n
        FROM (SELECT * FROM site_weather_grid JOIN sites USING (province, city) WHERE wind_capacity > 0)
        UNPIVOT INCLUDE NULLS (x FOR measure IN (windspeed_100m, windspeed_200m))
    )
), filled AS (
    SELECT *, coalesce(raw, lag(raw IGNORE NULLS) OVER w, lead(raw IGNORE NULLS) OVER w, 0) AS y
    FROM lags
    WINDOW w AS (PARTITION BY province, city, measure, n ORDER BY date_time)
)
SELECT
    province, city, date_time,
    bool_and(x IS NOT NULL AND raw IS NOT NULL) AS trainable,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 4) AS windspeed_100m_lag_4,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 12) AS windspeed_100m_lag_12,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 24) AS windspeed_100m_lag_24,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 36) AS windspeed_100m_lag_36,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 48) AS windspeed_100m_lag_48,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 72) AS windspeed_100m_lag_72,
    max(y) FILTER (measure = 'windspeed_100m' AND n = 96) AS windspeed_100m_lag_96,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 4) AS windspeed_200m_lag_4,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 12) AS windspeed_200m_lag_12,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 24) AS windspeed_200m_lag_24,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 36) AS windspeed_200m_lag_36,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 48) AS windspeed_200m_lag_48,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 72) AS windspeed_200m_lag_72,
    max(y) FILTER (measure = 'windspeed_200m' AND n = 96) AS windspeed_200m_lag_96
FROM filled
GROUP BY province, city, date_time
