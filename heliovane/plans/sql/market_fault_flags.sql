-- Wind and solar readings that are negative, jump or are frozen.
SELECT
    province, metric, trade_type, date_time, value,
    value < 0 AS negative,
    coalesce(round(abs(value - lag(value) OVER w), 2) > 3000, false) AS sudden_jump,
    value > 100 AND min(value) OVER (w ROWS 11 PRECEDING) = max(value) OVER (w ROWS 11 PRECEDING) AS frozen
FROM market_series_load
WHERE metric IN ('new_energy_wind', 'new_energy_solar') AND value IS NOT NULL
WINDOW w AS (PARTITION BY province, metric, trade_type ORDER BY date_time)
