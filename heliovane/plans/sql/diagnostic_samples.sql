-- Four samples per province by highest label, lowest label and seeded hash.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY province ORDER BY label DESC, date_time) AS high_power,
        row_number() OVER (PARTITION BY province ORDER BY label, date_time) AS low_power,
        row_number() OVER (
            PARTITION BY province ORDER BY md5('42|' || province || '|' || strftime(date_time, '%Y-%m-%d %H:%M:%S'))
        ) AS random
    FROM sequence_windows
)
SELECT province, sample_mode, pick::INT AS pick, start_time, date_time, label
FROM ranked
UNPIVOT (pick FOR sample_mode IN (high_power, low_power, random))
WHERE pick <= 4
