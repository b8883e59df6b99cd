-- The training set in deviations of its training rows.
SELECT
    province, technology, date_time, split,
    (power - power_mean) / (power_std + 1e-6) AS power_scaled,
    (driver - driver_mean) / (driver_std + 1e-6) AS driver_scaled,
    power AS power_restored
FROM clean_training_set
JOIN training_distribution USING (province, technology)
