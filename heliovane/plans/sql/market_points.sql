-- The readable provincial documents, each with its time and its value rounded half to even.
SELECT
    province, metric, trade_type,
    try_cast(info_date AS DATE) + to_minutes(try_cast(info_time[:2] AS INT) * 60 + try_cast(info_time[4:] AS INT))
        AS date_time,
    round_even((value * 100)::DOUBLE, 0) / 100 AS value,
    update_time, record_id
FROM market_rows
WHERE area = '汇总'
    AND regexp_full_match(info_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(info_date AS DATE)) > 0
    AND regexp_full_match(info_time, '[0-2][0-9]:[0-5][0-9]') AND info_time <= '24:00'
