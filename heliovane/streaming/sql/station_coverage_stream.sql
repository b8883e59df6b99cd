-- The stream ends at the batch job's coverage.
SELECT * FROM station_coverage
