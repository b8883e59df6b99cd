-- The wind features as one vector per wind node and time, with 0 for what is not the node's.
SELECT
    n.province, n.city, f.date_time,
    flatten(list([
        if(f.city = n.city, coalesce(f.windspeed_100m, 0), 0),
        if(f.city = n.city, coalesce(f.windspeed_200m, 0), 0),
        if(f.city = n.city OR s.paired_city = n.city, coalesce(f.pair_diff, 0), 0)
    ] ORDER BY s.site_id)) || first([
        if(n.wind_zone = 'north', coalesce(north_mean, 0), 0),
        if(n.wind_zone = 'south', coalesce(south_mean, 0), 0),
        hour_sin, hour_cos, month_sin, month_cos, minute_sin, minute_cos, day_of_month, time_idx
    ]) AS features
FROM wind_feature_table f
JOIN sites s ON s.province = f.province AND s.city = f.city
JOIN sites n ON n.province = f.province AND n.wind_capacity > 0
GROUP BY n.province, n.city, f.date_time
