-- Each wind node's attention-weighted blend of speeds.
SELECT
    province, target_city AS city, date_time,
    count(*)::INT AS n_neighbors,
    sum(attention) FILTER (source_city = target_city) AS self_weight,
    sum(attention * h) AS blended_speed
FROM attention_weights
GROUP BY ALL
