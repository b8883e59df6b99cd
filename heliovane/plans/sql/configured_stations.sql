-- The latest forecast per station and time, among the rows of configured cities.
SELECT *
FROM station_rows
SEMI JOIN sites USING (province, city)
QUALIFY row_number() OVER (
    PARTITION BY station_code, date_time ORDER BY version DESC, update_time DESC NULLS LAST, ingest_id DESC
) = 1
