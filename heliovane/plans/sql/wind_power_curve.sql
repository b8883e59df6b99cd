-- The median of power over speed cubed, from at least 100 usable pairs.
SELECT province, city, count(power) AS n_rows, if(n_rows >= 100, median(power / driver ^ 3), NULL) AS k
FROM representative_sites
LEFT JOIN (SELECT * FROM driven_labels WHERE driver BETWEEN 3 AND 25 AND power > 0) USING (province, technology)
WHERE technology = 'wind'
GROUP BY province, city
