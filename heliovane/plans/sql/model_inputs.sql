-- For each sound newest model, every feature's value at the times that all its cities have, numbered from 0.
WITH newest AS (
    SELECT * FROM sequence_models
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY saved_time DESC, model_id DESC) = 1
), listed AS (
    SELECT province, model_id, y_mean, y_std, len(features) AS n_features, unnest(features, max_depth := 2) FROM newest
), weather AS (
    SELECT province, city, measure, date_time, coalesce(x, 0) AS x
    FROM site_weather_grid
    UNPIVOT INCLUDE NULLS (x FOR measure IN (
        temperature_2m, apparent_temperature, humidity, pressure_surface, precipitation_instant, cloudcover,
        windspeed_10m, windspeed_100m, windspeed_200m, shortwave_radiation_instant
    ))
), sound AS (
    SELECT * FROM listed
    WHERE isfinite(y_mean) AND isfinite(y_std) AND isfinite(x_mean) AND isfinite(x_std) AND x_std > 0
        AND len(weights) = 96 AND len(list_filter(weights, lambda weight: isfinite(weight))) = 96
    QUALIFY count(*) OVER (PARTITION BY province, city, measure) = 1
), shared AS (
    SELECT * FROM sound
    JOIN weather USING (province, city, measure)
    QUALIFY count(*) OVER (PARTITION BY province, date_time) = n_features
)
SELECT *, (x - x_mean) / x_std AS z, dense_rank() OVER (PARTITION BY province ORDER BY date_time) - 1 AS i
FROM shared
QUALIFY count(*) OVER (PARTITION BY province, city, measure) >= 96
