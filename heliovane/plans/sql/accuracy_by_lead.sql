-- Accuracy per lead day, over all versions.
SELECT
    province, technology, (date_time::DATE - version::DATE)::INT AS lead_days,
    count(*) AS n_rows,
    count(DISTINCT version) AS n_versions,
    1 - avg(abs(greatest(predicted, 1000) - greatest(power, 1000)) / greatest(power, 1000)) AS business_accuracy,
    avg(abs(predicted - power)) AS mae,
    avg(predicted - power) AS bias
FROM stored_predictions
JOIN ahead_labels USING (province, technology, date_time)
WHERE predicted IS NOT NULL
GROUP BY ALL
