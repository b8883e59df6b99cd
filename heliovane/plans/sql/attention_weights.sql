-- The softmax attention of every wind edge at every complete time.
WITH ends AS (
    SELECT
        e.province, t.date_time, source_city, target_city, weight,
        coalesce(j.windspeed_100m, 0) AS h,
        0.1 * h - 0.1 * coalesce(i.windspeed_100m, 0) AS z,
        exp(weight + if(z > 0, z, 0.2 * z)) AS raised
    FROM site_graph e
    JOIN (SELECT DISTINCT province, date_time FROM wind_feature_table) t USING (province)
    LEFT JOIN wind_feature_table j ON j.province = e.province AND j.city = source_city AND j.date_time = t.date_time
    LEFT JOIN wind_feature_table i ON i.province = e.province AND i.city = target_city AND i.date_time = t.date_time
    WHERE technology = 'wind'
)
SELECT
    province, date_time, source_city, target_city, h,
    raised / sum(raised) OVER (PARTITION BY province, date_time, target_city) AS attention
FROM ends
