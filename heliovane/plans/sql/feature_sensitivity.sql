-- The mean absolute change of the capped prediction when one feature is held at 0, or at its mean.
SELECT
    province, city, measure,
    avg(abs(least(greatest(raw + y_std * (part_at_zero - part), 0), cap) - unchanged)) AS change_at_zero,
    avg(abs(least(greatest(raw + y_std * (part_at_mean - part), 0), cap) - unchanged)) AS change_at_mean
FROM (SELECT *, least(greatest(raw, 0), cap) AS unchanged FROM model_parts)
GROUP BY province, city, measure
