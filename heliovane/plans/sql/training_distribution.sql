-- The distribution of each series' training rows.
SELECT
    province, technology,
    count(*) AS n_rows,
    avg(power) AS power_mean,
    stddev_pop(power) AS power_std,
    min(power) AS power_min,
    max(power) AS power_max,
    quantile_cont(power, 0.05) AS power_p05,
    quantile_cont(power, 0.95) AS power_p95,
    avg(driver) AS driver_mean,
    stddev_pop(driver) AS driver_std,
    min(driver) AS driver_min,
    max(driver) AS driver_max
FROM clean_training_set
WHERE split = 'train'
GROUP BY province, technology
