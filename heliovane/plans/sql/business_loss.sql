-- The training objective and its terms.
SELECT
    province, technology,
    count(*) AS n_rows,
    avg(
        CASE WHEN actual < 2500 THEN 2 WHEN actual > 8000 THEN 3 ELSE 1 END
        * if(abs(error) <= 1000, error * error / 2, 1000 * (abs(error) - 500))
    ) AS huber_term,
    avg(abs(error) / greatest(abs(actual), 1000)) AS mape_term,
    ((stddev_pop(predicted) - stddev_pop(actual)) / (stddev_pop(actual) + 1e-6)) ^ 2 AS amplitude_term,
    1 - covar_pop(predicted, actual) / (stddev_pop(predicted) * stddev_pop(actual) + 1e-6) AS correlation_term,
    huber_term + 0.25 * mape_term + 0.03 * amplitude_term + 0.02 * correlation_term AS loss
FROM forecast_actual_pairs
GROUP BY province, technology
