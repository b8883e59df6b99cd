-- 96 quarter-hour means per observed day; empty ones lean on the same day and the next.
WITH points AS (
    SELECT key_id, unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 15 MINUTE)) AS t
    FROM (SELECT DISTINCT key_id, date_time::DATE::TIMESTAMP AS midnight FROM offshore_readings)
), bins AS (
    SELECT key_id, time_bucket(INTERVAL 15 MINUTE, date_time) AS t, count(*) AS n, avg(windspeed_100) AS y
    FROM offshore_readings
    WHERE windspeed_100 IS NOT NULL
    GROUP BY ALL
)
SELECT
    p.key_id,
    p.t AS date_time,
    if(a.t = p.t, a.n, 0) AS n_values,
    CASE
        WHEN a.t = p.t THEN a.y
        WHEN a.t::DATE = p.t::DATE AND b.t::DATE <= p.t::DATE + 1
            THEN a.y + (b.y - a.y) * epoch(p.t - a.t) / epoch(b.t - a.t)
        WHEN a.t::DATE = p.t::DATE THEN a.y
        WHEN b.t::DATE = p.t::DATE THEN b.y
    END AS windspeed_100
FROM points p
ASOF LEFT JOIN bins a ON p.key_id = a.key_id AND p.t >= a.t
ASOF LEFT JOIN bins b ON p.key_id = b.key_id AND p.t <= b.t
