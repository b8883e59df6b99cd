-- The daily summary of every day-ahead market series.
SELECT
    province, metric, date_time::DATE AS info_date,
    count(*) AS n_points,
    count(value) AS n_values,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value,
    sum(value) / 4 AS energy_mwh,
    first(date_time ORDER BY value DESC, date_time) FILTER (value IS NOT NULL) AS peak_time
FROM market_series_load
WHERE trade_type = 'ahead'
GROUP BY ALL
