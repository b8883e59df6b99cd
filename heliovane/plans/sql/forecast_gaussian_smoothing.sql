-- The newest wind forecast under a mirrored Gaussian filter.
WITH curve AS (
    SELECT province, date_time, predicted FROM stored_predictions WHERE newest AND technology = 'wind'
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY province ORDER BY date_time) - 1 AS i,
        count(*) OVER (PARTITION BY province) AS n,
        max(predicted) OVER (PARTITION BY province) AS peak
    FROM curve
    WHERE predicted IS NOT NULL
), taps AS (
    SELECT province, date_time, peak, n, exp(-k * k / 32) AS weight, ((i + k) % (2 * n) + 2 * n) % (2 * n) AS folded
    FROM (SELECT *, unnest(range(-16, 17)) AS k FROM numbered)
), smooth AS (
    SELECT
        t.province, t.date_time,
        least(greatest(sum(t.weight * o.predicted) / sum(t.weight), 0), 1.05 * max(t.peak)) AS smoothed
    FROM taps t
    JOIN numbered o ON o.province = t.province AND o.i = if(t.folded < t.n, t.folded, 2 * t.n - 1 - t.folded)
    GROUP BY t.province, t.date_time
)
SELECT province, date_time, predicted, smoothed
FROM curve
LEFT JOIN smooth USING (province, date_time)
