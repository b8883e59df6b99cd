-- Each offshore point's most common and longest gap.
WITH gaps AS (
    SELECT key_id, (epoch_us(date_time) - epoch_us(lag(date_time) OVER w)) // 1000000 AS gap
    FROM offshore_readings
    WINDOW w AS (PARTITION BY key_id ORDER BY date_time)
), counted AS (
    SELECT key_id, gap, count(gap) OVER (PARTITION BY key_id, gap) AS n FROM gaps
)
SELECT
    key_id,
    count(*) AS n_times,
    first(gap ORDER BY n DESC, gap) AS cadence_seconds,
    max(n) AS n_at_cadence,
    max(gap) AS max_gap_seconds,
    coalesce(cadence_seconds = 3600, false) AS hourly
FROM counted
GROUP BY key_id
