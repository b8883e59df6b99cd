-- Ablation importance per weather variable and per city.
SELECT
    province, group_kind, group_name,
    count(*) AS n_features,
    avg(importance_zero) AS mean_importance,
    stddev_pop(importance_zero) AS std_importance,
    max(importance_zero) AS max_importance
FROM ablation_importance
UNPIVOT (group_name FOR group_kind IN (measure, city))
GROUP BY ALL
