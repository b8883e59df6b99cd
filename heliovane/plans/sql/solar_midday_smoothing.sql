-- Least-squares parabolas through 11 midday values, written with the orthogonal polynomials 1, x and x² - 10.
WITH inputs AS (
    SELECT province, version, date_time, 'solar' AS input, new_energy_solar_pred AS y FROM stored_forecasts
    UNION ALL
    SELECT province, version, date_time, 'total', new_energy_solar_pred + new_energy_wind_pred FROM stored_forecasts
), segments AS (
    SELECT *, date_time::DATE AS day, row_number() OVER (w ORDER BY date_time) AS i, count(*) OVER w AS n
    FROM inputs
    WHERE y IS NOT NULL AND hour(date_time) BETWEEN 9 AND 14
    WINDOW w AS (PARTITION BY province, version, input, date_time::DATE)
), terms AS (
    SELECT province, version, input, a.date_time, a.i - centre AS t, b.i - centre AS x, b.y
    FROM (SELECT *, least(greatest(i, 6), n - 5) AS centre FROM segments WHERE n >= 11) a
    JOIN segments b USING (province, version, input, day)
    WHERE abs(b.i - centre) <= 5
), fitted AS (
    SELECT
        province, version, input, date_time,
        greatest(sum(y * (1 / 11 + x * t / 110 + (x * x - 10) * (t * t - 10) / 858)), 0) AS fit
    FROM terms
    GROUP BY ALL
)
SELECT
    province, version, date_time,
    max(coalesce(fit, y)) FILTER (input = 'solar') AS solar_smoothed,
    max(coalesce(fit, y)) FILTER (input = 'total') AS total_smoothed
FROM inputs
LEFT JOIN fitted USING (province, version, input, date_time)
GROUP BY ALL
