-- The pairs in the three folds at the end of each series.
WITH numbered AS (
    SELECT *, row_number() OVER (w ORDER BY date_time) - 1 AS i, count(*) OVER w AS n, 15 * n // 100 AS width
    FROM forecast_actual_pairs
    WINDOW w AS (PARTITION BY province, technology)
)
SELECT *, i < n - n // 5 AS in_sample
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM numbered)
WHERE i >= n - (4 - fold) * width AND i < n - (3 - fold) * width
