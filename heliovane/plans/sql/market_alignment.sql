-- All twelve series of a province on one time axis.
SELECT
    province, date_time,
    max(value) FILTER (metric = 'provincial_load' AND trade_type = 'ahead') AS provincial_load_ahead,
    max(value) FILTER (metric = 'tie_line' AND trade_type = 'ahead') AS tie_line_ahead,
    max(value) FILTER (metric = 'new_energy_total' AND trade_type = 'ahead') AS new_energy_total_ahead,
    max(value) FILTER (metric = 'new_energy_wind' AND trade_type = 'ahead') AS new_energy_wind_ahead,
    max(value) FILTER (metric = 'new_energy_solar' AND trade_type = 'ahead') AS new_energy_solar_ahead,
    max(value) FILTER (metric = 'non_market' AND trade_type = 'ahead') AS non_market_ahead,
    max(value) FILTER (metric = 'provincial_load' AND trade_type = 'realtime') AS provincial_load_realtime,
    max(value) FILTER (metric = 'tie_line' AND trade_type = 'realtime') AS tie_line_realtime,
    max(value) FILTER (metric = 'new_energy_total' AND trade_type = 'realtime') AS new_energy_total_realtime,
    max(value) FILTER (metric = 'new_energy_wind' AND trade_type = 'realtime') AS new_energy_wind_realtime,
    max(value) FILTER (metric = 'new_energy_solar' AND trade_type = 'realtime') AS new_energy_solar_realtime,
    max(value) FILTER (metric = 'non_market' AND trade_type = 'realtime') AS non_market_realtime
FROM market_series_load
WHERE trade_type IN ('ahead', 'realtime') AND metric IN (
    'provincial_load', 'tie_line', 'new_energy_total', 'new_energy_wind', 'new_energy_solar', 'non_market'
)
GROUP BY province, date_time
