-- The last revision of each offshore reading.
SELECT key_id, date_time, if(isfinite(windspeed_100), nullif(windspeed_100, -999), NULL) AS windspeed_100
FROM offshore_wind
QUALIFY row_number() OVER (PARTITION BY key_id, date_time ORDER BY update_time DESC NULLS LAST, ingest_id DESC) = 1
