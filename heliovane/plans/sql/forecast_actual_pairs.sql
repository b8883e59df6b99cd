-- The newest predictions with their labels.
SELECT province, technology, date_time, version, predicted, power AS actual, predicted - power AS error
FROM stored_predictions
JOIN ahead_labels USING (province, technology, date_time)
WHERE newest AND predicted IS NOT NULL
