-- The first and last valid time of each station, under every place that its rows name.
SELECT
    province, city, station_code,
    min(date_time) AS first_time,
    max(date_time) AS last_time,
    max(version) AS newest_version,
    count(*) AS n_rows
FROM station_forecasts
GROUP BY ALL
