-- The last revision of every point of every provincial series.
SELECT *
FROM market_points
QUALIFY row_number() OVER (
    PARTITION BY province, metric, trade_type, date_time ORDER BY update_time DESC NULLS LAST, record_id DESC
) = 1
