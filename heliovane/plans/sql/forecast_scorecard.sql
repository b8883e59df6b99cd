-- Each series' accuracies and regression metrics.
SELECT
    province, technology,
    count(*) AS n_rows,
    1 - avg(abs(greatest(predicted, 1000) - greatest(actual, 1000)) / greatest(actual, 1000)) AS business_accuracy,
    1 - avg(abs(error) / greatest(abs(actual), 1000)) AS accuracy,
    avg(error) AS bias,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse,
    if(regr_sxx(actual, actual) <= 1e-8, 0, 1 - sum(error * error) / regr_sxx(actual, actual)) AS r2,
    stddev_pop(predicted) AS predicted_std,
    stddev_pop(actual) AS actual_std
FROM forecast_actual_pairs
GROUP BY province, technology
