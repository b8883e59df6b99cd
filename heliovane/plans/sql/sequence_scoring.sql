-- The capped prediction of each province's newest model.
SELECT province, date_time, model_id, padded, max(least(greatest(raw, 0), cap)) AS predicted
FROM model_parts
GROUP BY ALL
