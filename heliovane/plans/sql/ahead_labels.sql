-- The day-ahead labels.
SELECT province, technology, date_time, power FROM power_labels WHERE trade_type = 'ahead'
