-- The summed absolute effect of each history step on the unlimited prediction.
WITH terms AS (
    SELECT province, i, y_std * z AS scaled, last_i, unnest(range(96)) AS lag_step, unnest(weights) AS weight
    FROM (SELECT *, max(i) OVER (PARTITION BY province) AS last_i FROM model_inputs)
), changes AS (
    SELECT province, lag_step, abs(sum(weight * scaled)) AS change
    FROM terms
    WHERE i + lag_step BETWEEN 95 AND last_i
    GROUP BY province, lag_step, i
)
SELECT
    province, lag_step::INT AS lag_step,
    sum(change) AS total_change,
    sum(change) / (1e-10 + sum(sum(change)) OVER (PARTITION BY province)) AS importance
FROM changes
GROUP BY province, lag_step
