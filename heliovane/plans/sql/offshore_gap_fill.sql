-- The offshore readings, interpolated by row position and filled to both ends.
WITH numbered AS (
    SELECT *, windspeed_100 AS x, row_number() OVER (PARTITION BY key_id ORDER BY date_time) AS i
    FROM offshore_readings
), anchored AS (
    SELECT
        *,
        lag(x IGNORE NULLS) OVER w AS x0,
        lag(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i0,
        lead(x IGNORE NULLS) OVER w AS x1,
        lead(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i1
    FROM numbered
    WINDOW w AS (PARTITION BY key_id ORDER BY i)
)
SELECT
    key_id, date_time, windspeed_100,
    coalesce(x, x0 + (x1 - x0) * (i - i0) / (i1 - i0), x0) AS interpolated,
    coalesce(interpolated, x1, 0) AS filled
FROM anchored
