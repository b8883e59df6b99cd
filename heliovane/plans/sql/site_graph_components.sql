-- Each node's connected component, and its distance from the largest node.
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (w ORDER BY capacity DESC, site_id) = 1 AS is_hub, count(*) OVER w AS n_nodes
    FROM graph_nodes
    WINDOW w AS (PARTITION BY province, technology)
), walks AS (
    SELECT province, technology, city, site_id AS origin, is_hub, n_nodes, 0 AS steps FROM nodes
    UNION
    SELECT w.province, w.technology, e.target_city, origin, is_hub, n_nodes, steps + 1
    FROM walks w
    JOIN site_graph e ON e.province = w.province AND e.technology = w.technology AND e.source_city = w.city
    WHERE steps < n_nodes
)
SELECT
    province, technology, city,
    min(origin) AS component_id,
    count(DISTINCT origin) AS component_size,
    min(steps) FILTER (is_hub) AS hops
FROM walks
GROUP BY province, technology, city
