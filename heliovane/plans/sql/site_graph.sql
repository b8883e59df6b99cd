-- The directed edges of each province's wind and solar graph.
WITH nodes AS (
    SELECT *, max(capacity) OVER w AS largest, count(*) FILTER (observed) OVER w AS n_observed
    FROM graph_nodes
    WINDOW w AS (PARTITION BY province, technology)
), pairs AS (
    SELECT
        province, technology, a.city AS city_a, b.city AS city_b,
        ln(1 + a.capacity) * ln(1 + b.capacity) / ln(1 + a.largest) ^ 2 AS c,
        CASE
            WHEN a.city = b.city THEN 'self'
            WHEN a.n_observed < 2 THEN 'fallback'
            WHEN a.observed AND b.observed THEN 'correlated'
            ELSE 'weak'
        END AS kind
    FROM nodes a
    JOIN nodes b USING (province, technology)
)
SELECT
    province, technology, city_a AS source_city, city_b AS target_city, kind,
    CASE kind
        WHEN 'self' THEN 0.15
        WHEN 'fallback' THEN greatest(c, 0.001)
        WHEN 'correlated' THEN (correlation - 0.45) * c
        ELSE 0.45 * c
    END AS weight
FROM pairs
LEFT JOIN site_correlation USING (province, technology, city_a, city_b)
WHERE weight > 0
