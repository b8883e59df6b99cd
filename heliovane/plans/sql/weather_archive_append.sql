-- What the archive of both feeds holds per feed and issue date.
WITH archive AS (
    SELECT *, 'HRES' AS meteo_source FROM station_forecasts
    UNION ALL BY NAME
    SELECT *, 'ENS_EXTEND' AS meteo_source FROM extended_forecasts
)
SELECT
    meteo_source,
    version::DATE AS version_date,
    count(*) AS n_rows,
    count(DISTINCT station_code) AS n_stations,
    min(date_time) AS first_time,
    max(date_time) AS last_time,
    count(*) FILTER (isfinite(windspeed_100m) AND windspeed_100m <> -999) AS n_windspeed,
    count(*) FILTER (isfinite(winddir_100m) AND winddir_100m <> -999) AS n_winddir,
    count(*) FILTER (isfinite(pressure_surface) AND pressure_surface <> -999) AS n_pressure
FROM archive
GROUP BY ALL
