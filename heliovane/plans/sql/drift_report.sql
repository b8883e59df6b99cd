-- The last twelve days' predictions and weather against the training distribution.
WITH predictions AS (
    SELECT
        province, technology,
        count(*) AS n_rows, avg(predicted) AS predicted_mean, stddev_pop(predicted) AS predicted_std
    FROM stored_predictions
    WHERE newest AND predicted IS NOT NULL AND date_time::DATE BETWEEN DATE '2025-05-04' AND DATE '2025-05-15'
    GROUP BY province, technology
), weather AS (
    SELECT
        province, technology,
        avg((driver - driver_mean) / (driver_std + 1e-6)) AS scaled_weather_mean,
        stddev_pop((driver - driver_mean) / (driver_std + 1e-6)) AS scaled_weather_std
    FROM flagged_labels
    JOIN training_distribution USING (province, technology)
    WHERE date_time::DATE BETWEEN DATE '2025-05-04' AND DATE '2025-05-15'
    GROUP BY province, technology
)
SELECT
    predictions.*,
    predicted_mean - power_mean AS mean_shift,
    predicted_std - power_std AS std_shift,
    predicted_std < power_std / 2 AS compressed,
    scaled_weather_mean, scaled_weather_std
FROM predictions
JOIN training_distribution USING (province, technology)
LEFT JOIN weather USING (province, technology)
