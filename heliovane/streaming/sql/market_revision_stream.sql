-- The clean market series, with the number of records behind each point.
SELECT *
FROM market_series_load
JOIN (SELECT province, metric, trade_type, date_time, count(*) AS n_records FROM market_points GROUP BY ALL)
    USING (province, metric, trade_type, date_time)
