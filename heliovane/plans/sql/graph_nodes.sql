-- One row per site and installed technology; observed tells whether the site has weather.
WITH marked AS (
    SELECT sites.*, seen.city IS NOT NULL AS observed
    FROM sites
    LEFT JOIN (SELECT DISTINCT province, city FROM site_weather_grid) seen USING (province, city)
)
SELECT *, 'wind' AS technology, wind_capacity AS capacity FROM marked WHERE wind_capacity > 0
UNION ALL
SELECT *, 'solar', solar_capacity FROM marked WHERE solar_capacity > 0
