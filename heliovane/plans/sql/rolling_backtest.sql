-- The extent and scores of each fold.
SELECT
    province, technology, fold,
    min(date_time) AS start_time,
    max(date_time) AS end_time,
    count(*) AS n_rows,
    count(*) FILTER (in_sample) AS n_in_sample,
    1 - avg(abs(error) / greatest(abs(actual), 1000)) AS accuracy,
    avg(error) AS bias,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse,
    if(regr_sxx(actual, actual) <= 1e-8, 0, 1 - sum(error * error) / regr_sxx(actual, actual)) AS r2,
    stddev_pop(predicted) AS predicted_std,
    stddev_pop(actual) AS actual_std
FROM backtest_rows
GROUP BY province, technology, fold
