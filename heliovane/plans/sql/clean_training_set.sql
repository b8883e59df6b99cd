-- The unflagged labels, split by time and weighted by recency.
WITH numbered AS (
    SELECT *, row_number() OVER (w ORDER BY date_time) - 1 AS i, count(*) OVER w - count(*) OVER w // 5 AS m
    FROM flagged_labels
    WHERE NOT anomaly
    WINDOW w AS (PARTITION BY province, technology)
), weighted AS (
    SELECT *, if(i < m, 1 + least(greatest((i / greatest(m - 1, 1) - 0.7) / 0.3, 0), 1), NULL) AS raw FROM numbered
)
SELECT
    province, technology, date_time, power, driver,
    if(i < m, 'train', 'validation') AS split,
    raw / avg(raw) OVER (PARTITION BY province, technology) AS weight
FROM weighted
