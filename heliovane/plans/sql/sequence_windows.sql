-- Every run of 96 clean wind rows, summarised by its step-weighted mean speeds.
WITH steps AS (
    SELECT
        province, date_time, c.power,
        count(*) AS n_sites,
        avg(coalesce(windspeed_100m, 0)) AS mean_100m,
        avg(coalesce(windspeed_200m, 0)) AS mean_200m
    FROM wind_feature_table
    JOIN clean_training_set c USING (province, date_time)
    WHERE technology = 'wind'
    GROUP BY ALL
)
SELECT
    province, date_time,
    min(date_time) OVER w AS start_time,
    epoch(date_time - start_time) = 95 * 900 AS contiguous,
    power AS label,
    least(greatest(year(date_time) - 2018, 0), 12)::INT AS year_id,
    n_sites::INT AS n_sites,
    list_sum(list_transform(list(mean_100m) OVER w, lambda x, j: x * j)) / 4656 AS ramp_100m,
    list_sum(list_transform(list(mean_200m) OVER w, lambda x, j: x * j)) / 4656 AS ramp_200m
FROM steps
WINDOW w AS (PARTITION BY province ORDER BY date_time ROWS 95 PRECEDING)
QUALIFY count(*) OVER w = 96
