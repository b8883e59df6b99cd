-- Every market time with its slot and the tag of its date.
SELECT
    province, date_time,
    date_time::DATE AS info_date,
    strftime(date_time, '%H:%M') AS info_time,
    ((hour(date_time) * 60 + minute(date_time)) // 15)::INT AS time_idx,
    CASE
        WHEN day_off IS NULL THEN if(isodow(date_time) >= 6, 0, -1)
        WHEN NOT day_off THEN -1
        WHEN holiday_name IS NULL THEN 0
        ELSE list_position([
            'new_years_day', 'spring_festival', 'tomb_sweeping_day', 'labour_day',
            'dragon_boat_festival', 'mid_autumn_festival', 'national_day'
        ], holiday_name)
    END::INT AS holiday_tag
FROM (SELECT DISTINCT province, date_time FROM market_series_load)
LEFT JOIN holidays ON holidays.info_date = date_time::DATE
