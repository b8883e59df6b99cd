-- The spread of each series' scores over its folds.
SELECT
    province, technology,
    avg(accuracy) AS accuracy_mean,
    stddev_pop(accuracy) AS accuracy_std,
    min(accuracy) AS accuracy_min,
    max(accuracy) AS accuracy_max,
    avg(r2) AS r2_mean,
    avg(mae) AS mae_mean,
    avg(rmse) AS rmse_mean
FROM rolling_backtest
GROUP BY province, technology
