-- The forecast store after the power CSV files have been applied in order.
WITH lines AS (
    SELECT
        row_number() OVER (ORDER BY modified_time, object_key, line_number) AS turn,
        max(as_text) FILTER (name = 'province') AS province,
        max(as_time) FILTER (name = 'date_time') AS date_time,
        max(as_time) FILTER (name = 'version') AS version,
        bool_or(name = 'new_energy_wind_pred') AS has_wind,
        bool_or(name = 'new_energy_solar_pred') AS has_solar,
        max(as_number) FILTER (name = 'new_energy_wind_pred') AS wind,
        max(as_number) FILTER (name = 'new_energy_solar_pred') AS solar
    FROM csv_fields
    WHERE starts_with(object_key, 'power/')
    GROUP BY modified_time, object_key, line_number
), named AS (
    SELECT
        province, date_time, version,
        bool_or(has_wind) AS sets_wind,
        bool_or(has_solar) AS sets_solar,
        last(wind ORDER BY turn) FILTER (has_wind) AS wind,
        last(solar ORDER BY turn) FILTER (has_solar) AS solar
    FROM lines
    WHERE province IS NOT NULL AND date_time IS NOT NULL AND version IS NOT NULL
    GROUP BY province, date_time, version
)
SELECT
    province, date_time, version, version_diff, meteo_source,
    if(sets_wind, wind, new_energy_wind_pred) AS new_energy_wind_pred,
    if(sets_solar, solar, new_energy_solar_pred) AS new_energy_solar_pred,
    CASE WHEN s.province IS NULL THEN 'inserted' WHEN named.province IS NULL THEN 'kept' ELSE 'updated' END AS status
FROM stored_forecasts s
FULL JOIN named USING (province, date_time, version)
