-- The station rows that the default prediction run needs, without copies.
SELECT DISTINCT *
FROM station_rows
SEMI JOIN sites USING (province, city)
WHERE date_time::DATE BETWEEN DATE '2025-04-30' AND DATE '2025-05-15' AND version_diff BETWEEN 0 AND 2
