-- How each model's importance is spread over its history.
SELECT
    province,
    sum(importance) FILTER (lag_step < 12) AS recent_12_share,
    sum(importance) FILTER (lag_step < 24) AS recent_24_share,
    -sum(importance * ln(importance + 1e-12)) AS entropy,
    list(lag_step ORDER BY round(importance, 9) DESC, lag_step)[:5] AS top_lags,
    CASE WHEN recent_24_share > 0.7 THEN 'recent' WHEN recent_24_share < 0.4 THEN 'long' ELSE 'mixed' END AS reliance
FROM lag_importance
GROUP BY province
