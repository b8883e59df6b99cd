-- The wind and solar flags in one table.
SELECT
    province, 'wind' AS technology, date_time, power, windspeed AS driver,
    sudden_jump, frozen, curve_high OR curve_low AS power_curve, false AS solar_night, anomaly
FROM wind_anomaly_flags
UNION ALL
SELECT province, 'solar', date_time, power, radiation, sudden_jump, frozen, false, solar_night, anomaly
FROM solar_anomaly_flags
