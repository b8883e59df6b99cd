-- The largest observed wind site and the first observed solar site of each province.
SELECT province, technology, city
FROM graph_nodes
WHERE observed
QUALIFY row_number() OVER (
    PARTITION BY province, technology ORDER BY if(technology = 'wind', capacity, 0) DESC, site_id
) = 1
