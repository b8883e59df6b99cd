-- Each feature's part of the standardised prediction at each time, and its parts when held at 0 or at its mean. Times
-- before the first full window borrow that window.
WITH windows AS (
    SELECT *, list_reverse(list(z) OVER (w ORDER BY i ROWS 95 PRECEDING)) AS history, avg(x) OVER w AS usual
    FROM model_inputs
    WINDOW w AS (PARTITION BY province, city, measure)
), parts AS (
    SELECT
        t.province, t.city, t.measure, t.date_time, t.model_id, t.y_mean, t.y_std, t.i < 95 AS padded,
        list_dot_product(f.history, f.weights) AS part,
        list_sum(f.weights) * (0 - f.x_mean) / f.x_std AS part_at_zero,
        list_sum(f.weights) * (f.usual - f.x_mean) / f.x_std AS part_at_mean
    FROM model_inputs t
    JOIN windows f ON f.province = t.province AND f.city = t.city AND f.measure = t.measure AND f.i = greatest(t.i, 95)
)
SELECT *, y_mean + y_std * sum(part) OVER (PARTITION BY province, date_time) AS raw, 0.98 * capacity AS cap
FROM parts
LEFT JOIN wind_fleet USING (province)
