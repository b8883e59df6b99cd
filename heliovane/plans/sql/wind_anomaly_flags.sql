-- The wind labels with every rule's flag.
WITH curves AS (
    SELECT province, median(power / driver ^ 3) AS k
    FROM candidate_labels
    WHERE technology = 'wind' AND driver BETWEEN 3 AND 25
    GROUP BY province
    HAVING count(*) >= 100
)
SELECT
    province, date_time, power, driver AS windspeed,
    if(k IS NULL, NULL, least(k * driver ^ 3, capacity)) AS expected,
    sudden_jump, frozen,
    k IS NOT NULL AND power > 3.5 * expected AND driver > 6 AS curve_high,
    k IS NOT NULL AND power < expected / 3.5 AND driver > 5 AND power > 100 AS curve_low,
    sudden_jump OR frozen OR curve_high OR curve_low AS anomaly
FROM candidate_labels
LEFT JOIN curves USING (province)
LEFT JOIN wind_fleet USING (province)
WHERE technology = 'wind'
