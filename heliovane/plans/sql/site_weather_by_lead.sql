-- Each city's mean of its stations' last revisions at each lead day.
WITH chosen AS (
    SELECT * FROM station_rows
    SEMI JOIN sites USING (province, city)
    WHERE version_diff BETWEEN 0 AND 2
    QUALIFY row_number() OVER (
        PARTITION BY station_code, date_time, version_diff ORDER BY update_time DESC NULLS LAST, ingest_id DESC
    ) = 1
)
SELECT
    province, city, date_time, version_diff,
    count(*) AS n_stations,
    max(version) AS version,
    sum(temperature_2m) / count(*) AS temperature_2m,
    sum(cloudcover) / count(*) AS cloudcover,
    sum(windspeed_100m) / count(*) AS windspeed_100m,
    sum(windspeed_200m) / count(*) AS windspeed_200m,
    sum(shortwave_radiation_instant) / count(*) AS shortwave_radiation_instant
FROM chosen
GROUP BY province, city, date_time, version_diff
