-- The good lines of the weather CSV files.
SELECT
    object_key, line_number,
    max(as_text) FILTER (name = 'station_code') AS station_code,
    max(as_time) FILTER (name = 'date_time') AS date_time,
    max(as_time) FILTER (name = 'version') AS version,
    max(as_time) FILTER (name = 'update_time') AS update_time,
    max(as_text) FILTER (name = 'province') AS province,
    max(as_text) FILTER (name = 'city') AS city,
    max(as_number) FILTER (name = 'temperature_2m') AS temperature_2m,
    max(as_number) FILTER (name = 'cloudcover') AS cloudcover,
    max(as_number) FILTER (name = 'windspeed_100m') AS windspeed_100m,
    max(as_number) FILTER (name = 'windspeed_200m') AS windspeed_200m,
    max(as_number) FILTER (name = 'shortwave_radiation_instant') AS shortwave_radiation_instant
FROM csv_fields
WHERE starts_with(object_key, 'weather/')
GROUP BY object_key, line_number
HAVING station_code IS NOT NULL AND date_time IS NOT NULL AND version IS NOT NULL
