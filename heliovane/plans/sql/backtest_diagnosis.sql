-- Each series' ten backtest days with the largest error.
SELECT
    province, technology,
    row_number() OVER (
        PARTITION BY province, technology ORDER BY round(avg(abs(error)), 6) DESC, date_time::DATE, fold
    )::INT AS day_rank,
    fold, date_time::DATE AS info_date,
    count(*) AS n_rows,
    avg(actual) AS actual_mean,
    avg(predicted) AS predicted_mean,
    max(actual) AS actual_max,
    max(predicted) AS predicted_max,
    avg(abs(error)) AS mae,
    avg(error) AS bias
FROM backtest_rows
GROUP BY province, technology, fold, date_time::DATE
QUALIFY day_rank <= 10
