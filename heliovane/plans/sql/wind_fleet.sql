-- The wind capacity of the provinces where it is known.
SELECT province, capacity FROM latest_capacity WHERE technology = 'wind' AND capacity > 0
