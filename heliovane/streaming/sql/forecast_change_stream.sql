-- The stream ends at the result of replaying the whole log.
SELECT * FROM forecast_change_replay
