-- Each wind node's share of its province's attention within the windows of the four highest-power samples.
WITH times AS (
    SELECT province, c.date_time
    FROM clean_training_set c
    JOIN diagnostic_samples s USING (province)
    WHERE technology = 'wind' AND sample_mode = 'high_power' AND c.date_time BETWEEN s.start_time AND s.date_time
), matrix AS (
    SELECT province, source_city, target_city, avg(attention) AS share
    FROM attention_weights
    JOIN times USING (province, date_time)
    GROUP BY ALL
)
SELECT
    province, source_city AS city,
    sum(share) / max(n_nodes) AS mean_share,
    max(share) AS max_share,
    max(share) FILTER (source_city = target_city) AS self_share,
    CASE
        WHEN round(mean_share, 9) > 0.5 THEN 'strong'
        WHEN round(mean_share, 9) >= 0.3 THEN 'moderate'
        ELSE 'diffuse'
    END AS dominance
FROM (SELECT *, count(DISTINCT target_city) OVER (PARTITION BY province) AS n_nodes FROM matrix)
GROUP BY province, source_city
