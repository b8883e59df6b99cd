-- The stream ends at one alert per true flag of the batch job.
SELECT province, metric, trade_type, date_time, rule, value
FROM market_fault_flags
UNPIVOT (fires FOR rule IN (negative, sudden_jump, frozen))
WHERE fires
