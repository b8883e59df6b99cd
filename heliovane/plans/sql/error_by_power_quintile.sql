-- Count and error between the distinct quintile edges of each series' actual power.
WITH series AS (
    SELECT province, technology, list(actual ORDER BY actual) AS xs, count(*) - 1 AS top, unnest(range(6)) AS j
    FROM forecast_actual_pairs
    GROUP BY province, technology
), edges AS (
    SELECT DISTINCT province, technology, low + (high - low) * (j * top % 5 / 5) AS edge
    FROM (SELECT *, xs[j * top // 5 + 1] AS low, xs[(j * top + 4) // 5 + 1] AS high FROM series)
), bins AS (
    SELECT
        province, technology,
        row_number() OVER w AS bin,
        edge AS lower_edge,
        coalesce(lead(edge) OVER w, edge) AS upper_edge
    FROM edges
    WINDOW w AS (PARTITION BY province, technology ORDER BY edge)
    QUALIFY bin = 1 OR upper_edge > lower_edge
)
SELECT
    b.province, b.technology, bin::INT AS bin, lower_edge, upper_edge,
    count(actual) AS n_rows,
    avg(abs(error)) AS mae
FROM bins b
LEFT JOIN forecast_actual_pairs p
    ON p.province = b.province AND p.technology = b.technology
    AND actual <= upper_edge AND (actual > lower_edge OR bin = 1)
GROUP BY ALL
