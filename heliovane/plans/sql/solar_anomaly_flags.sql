-- The solar labels with every rule's flag.
SELECT
    province, date_time, power, driver AS radiation, sudden_jump, frozen,
    driver < 1 AND power > 50 AS solar_night,
    sudden_jump OR frozen OR solar_night AS anomaly
FROM candidate_labels
WHERE technology = 'solar'
