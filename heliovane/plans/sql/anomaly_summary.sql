-- How many labels each rule flags per series.
SELECT
    province, technology,
    count(*) AS n_rows,
    count(*) FILTER (sudden_jump) AS n_sudden_jump,
    count(*) FILTER (frozen) AS n_frozen,
    count(*) FILTER (power_curve) AS n_power_curve,
    count(*) FILTER (solar_night) AS n_solar_night,
    n_sudden_jump + n_frozen + n_power_curve + n_solar_night AS n_flags,
    count(*) FILTER (anomaly) AS n_anomalies,
    n_rows - n_anomalies AS n_clean
FROM flagged_labels
GROUP BY province, technology
