-- The absolute correlation of every two observed nodes of a graph.
WITH measured AS (
    SELECT
        province, technology, a.city AS city_a, b.city AS city_b,
        count(*) AS n_times,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), abs(corr(a.x, b.x)), 0) AS correlation
    FROM node_values a
    JOIN node_values b USING (province, technology, date_time)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT province, technology, a.city AS city_a, b.city AS city_b
    FROM graph_nodes a
    JOIN graph_nodes b USING (province, technology)
    WHERE a.observed AND b.observed
)
SELECT pairs.*, coalesce(n_times, 0) AS n_times, if(city_a = city_b, 1, coalesce(correlation, 0)) AS correlation
FROM pairs
LEFT JOIN measured USING (province, technology, city_a, city_b)
