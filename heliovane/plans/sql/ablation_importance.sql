-- The rise in error when one feature is held at 0, or at its mean.
WITH predictions AS (
    SELECT
        province, city, measure, power, greatest(abs(power), 1000) AS scale,
        least(greatest(raw, 0), cap) AS unchanged,
        least(greatest(raw + y_std * (part_at_zero - part), 0), cap) AS at_zero,
        least(greatest(raw + y_std * (part_at_mean - part), 0), cap) AS at_mean
    FROM model_parts
    JOIN wind_labels USING (province, date_time)
)
SELECT
    province, city, measure,
    avg(abs(unchanged - power) / scale) AS baseline_error,
    avg(abs(at_zero - power) / scale) - baseline_error AS importance_zero,
    avg(abs(at_mean - power) / scale) - baseline_error AS importance_mean
FROM predictions
GROUP BY province, city, measure
