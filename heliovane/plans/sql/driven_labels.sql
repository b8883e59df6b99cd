-- The day-ahead labels with the wind speed or radiation of the representative site.
SELECT province, technology, date_time, power, round(x, 9) AS driver
FROM ahead_labels
JOIN node_values USING (province, technology, date_time)
JOIN representative_sites USING (province, technology, city)
WHERE x IS NOT NULL
