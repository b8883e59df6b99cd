-- The forecast store after the two routine updates; one that matches nothing inserts a row.
WITH renamed AS (
    SELECT * REPLACE (
        if(meteo_source = 'ENS', 'ENS_EXTEND', meteo_source) AS meteo_source,
        if(meteo_source = 'ENS', TIMESTAMP '2025-05-16 09:00:00', update_time) AS update_time
    )
    FROM stored_forecasts
    UNION ALL BY NAME
    SELECT 'ENS_EXTEND' AS meteo_source, TIMESTAMP '2025-05-16 09:00:00' AS update_time
    WHERE NOT EXISTS (SELECT * FROM stored_forecasts s WHERE s.meteo_source = 'ENS')
)
SELECT * REPLACE (
    if(version = TIMESTAMP '2025-05-16 18:00:00', 0, new_energy_solar_pred) AS new_energy_solar_pred,
    if(version = TIMESTAMP '2025-05-16 18:00:00', TIMESTAMP '2025-05-16 09:00:00', update_time) AS update_time
)
FROM renamed
UNION ALL BY NAME
SELECT
    TIMESTAMP '2025-05-16 18:00:00' AS version,
    0 AS new_energy_solar_pred,
    TIMESTAMP '2025-05-16 09:00:00' AS update_time
WHERE NOT EXISTS (SELECT * FROM renamed r WHERE r.version = TIMESTAMP '2025-05-16 18:00:00')
