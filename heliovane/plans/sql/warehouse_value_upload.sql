-- The stored forecasts in the warehouse's long layout.
SELECT
    province, technology, date_time, version AS data_version, predicted AS value,
    strftime(version, '%Y-%m-%d') AS version_date,
    strftime(version, '%H:%M:%S') AS version_time,
    strftime(date_time, '%Y-%m-%d') AS info_date,
    replace(strftime(date_time + INTERVAL 15 MINUTE, '%H:%M'), '00:00', '24:00') AS info_time,
    (date_time::DATE - version::DATE)::INT AS lead_days,
    (least(date_time::DATE, DATE '2025-05-17') - version::DATE)::INT AS capped_lead_days,
    floor((epoch(date_time - version) / 3600 - 9) / 12)::INT AS half_day_lead,
    'unify' AS node_name,
    'V3.0' AS model_version,
    '20250516-090000' AS model_log_name,
    TIMESTAMP '2025-05-16 09:00:00' AS update_time
FROM stored_predictions
