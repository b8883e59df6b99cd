-- The day-ahead wind labels.
SELECT province, date_time, power FROM ahead_labels WHERE technology = 'wind'
