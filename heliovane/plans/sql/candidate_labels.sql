-- The labels of at least 50 MW, with the flags that need no weather.
SELECT
    *,
    coalesce(round(abs(power - lag(power) OVER w), 4) > 3000, false) AS sudden_jump,
    power > 100 AND min(power) OVER (w ROWS 11 PRECEDING) = max(power) OVER (w ROWS 11 PRECEDING) AS frozen
FROM driven_labels
WHERE power >= 50
WINDOW w AS (PARTITION BY province, technology ORDER BY date_time)
