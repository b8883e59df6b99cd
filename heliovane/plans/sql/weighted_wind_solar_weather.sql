-- The newest wind-weighted and solar-weighted rows side by side, where they agree in issue and lead.
WITH latest AS (
    SELECT * REPLACE (
        least(greatest(coalesce(humidity, 0), 0), 100) AS humidity,
        least(greatest(coalesce(cloudcover, 0), 0), 100) AS cloudcover
    )
    FROM weighted_runs
    QUALIFY version = max(version) OVER (PARTITION BY province, technology, meteo_scope, scope_name, date_time)
)
SELECT
    province, meteo_scope, scope_name, date_time, version, version_diff,
    wind.temperature_2m AS temperature_2m_wind,
    wind.humidity AS humidity_wind,
    wind.cloudcover AS cloudcover_wind,
    wind.windspeed_100m AS windspeed_100m_wind,
    wind.shortwave_radiation_instant AS shortwave_radiation_instant_wind,
    solar.temperature_2m AS temperature_2m_solar,
    solar.humidity AS humidity_solar,
    solar.cloudcover AS cloudcover_solar,
    solar.windspeed_100m AS windspeed_100m_solar,
    solar.shortwave_radiation_instant AS shortwave_radiation_instant_solar
FROM latest wind
JOIN latest solar USING (province, meteo_scope, scope_name, date_time, version, version_diff)
WHERE wind.technology = 'wind' AND solar.technology = 'solar'
