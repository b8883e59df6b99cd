-- One labelled row per province and time that all its regular stations have from one issue and lead.
WITH numbered AS (
    SELECT
        *,
        shortwave_radiation_instant AS x,
        row_number() OVER (PARTITION BY province, station_code ORDER BY date_time) AS i
    FROM configured_stations
    QUALIFY 2 * count(*) OVER (PARTITION BY province, station_code)
        > count(DISTINCT date_time) OVER (PARTITION BY province)
), anchored AS (
    SELECT
        *,
        lag(x IGNORE NULLS) OVER w AS x0,
        lag(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i0,
        lead(x IGNORE NULLS) OVER w AS x1,
        lead(if(x IS NULL, NULL, i) IGNORE NULLS) OVER w AS i1,
        count(DISTINCT station_code) OVER (PARTITION BY province) AS n_stations
    FROM numbered
    WINDOW w AS (PARTITION BY province, station_code ORDER BY i)
), wide AS (
    SELECT
        province, date_time, version, version_diff,
        list(station_code ORDER BY station_code) AS stations,
        list(windspeed_100m ORDER BY station_code) AS windspeed_100m,
        list(windspeed_200m ORDER BY station_code) AS windspeed_200m,
        list(temperature_2m ORDER BY station_code) AS temperature_2m,
        list(apparent_temperature ORDER BY station_code) AS apparent_temperature,
        list(least(greatest(coalesce(cloudcover, 0), 0), 100) ORDER BY station_code) AS cloudcover,
        list(least(greatest(coalesce(humidity, 0), 0), 100) ORDER BY station_code) AS humidity,
        list(greatest(coalesce(x, x0 + (x1 - x0) * (i - i0) / (i1 - i0), x0, 0), 0) ORDER BY station_code)
            AS shortwave_radiation_instant
    FROM anchored
    WHERE version_diff IS NOT NULL
    GROUP BY province, date_time, version, version_diff
    HAVING count(*) = max(n_stations)
)
SELECT wide.*, w.power AS wind_power, s.power AS solar_power
FROM wide
LEFT JOIN ahead_labels w ON w.technology = 'wind' AND w.province = wide.province AND w.date_time = wide.date_time
LEFT JOIN ahead_labels s ON s.technology = 'solar' AND s.province = wide.province AND s.date_time = wide.date_time
