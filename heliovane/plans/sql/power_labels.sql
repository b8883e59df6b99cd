-- Wind and solar output rescaled to the latest capacity, at least 0.
SELECT
    s.province, s.technology, s.trade_type, s.date_time, s.value,
    m.capacity AS month_capacity,
    greatest(if(m.capacity IS NULL, s.value, round(l.capacity / m.capacity * s.value, 4)), 0) AS power
FROM (
    SELECT *, replace(metric, 'new_energy_', '') AS technology
    FROM market_series_load
    WHERE metric IN ('new_energy_wind', 'new_energy_solar') AND value IS NOT NULL
) s
LEFT JOIN monthly_capacity m
    ON m.province = s.province AND m.technology = s.technology
    AND m.year = year(s.date_time) AND m.month = month(s.date_time) AND m.capacity > 0 AND isfinite(m.capacity)
LEFT JOIN latest_capacity l ON l.province = s.province AND l.technology = s.technology
