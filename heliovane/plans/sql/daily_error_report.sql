-- Each series' levels, peaks and errors per date.
SELECT
    province, technology, date_time::DATE AS info_date,
    count(*) AS n_rows,
    avg(actual) AS actual_mean,
    avg(predicted) AS predicted_mean,
    max(actual) AS actual_max,
    max(predicted) AS predicted_max,
    avg(abs(error)) AS mae,
    avg(error) AS bias
FROM forecast_actual_pairs
GROUP BY ALL
