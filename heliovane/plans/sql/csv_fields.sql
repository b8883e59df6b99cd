-- One row per field of every CSV line that has as many fields as its header, read as text, time and number.
WITH lines AS (
    SELECT
        object_key, modified_time,
        string_split(regexp_replace(all_lines[1], '^\x{FEFF}', ''), ',') AS header,
        generate_subscripts(all_lines, 1)::INT AS line_number,
        string_split(unnest(all_lines), ',') AS fields
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS all_lines FROM bucket_objects)
    WHERE ends_with(object_key, '.csv')
), cells AS (
    SELECT object_key, modified_time, line_number, unnest(header) AS name, nullif(unnest(fields), '') AS as_text
    FROM lines
    WHERE line_number > 1 AND len(fields) = len(header)
)
SELECT
    *,
    CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\+.*)?') AND as_text[:4] <> '0000'
        THEN try_strptime(as_text[:19], '%Y-%m-%d %H:%M:%S')
    END AS as_time,
    CASE WHEN regexp_full_match(as_text, '[-+]?[0-9.][-+0-9.eE]*') AND isfinite(try_cast(as_text AS DOUBLE))
        THEN nullif(try_cast(as_text AS DOUBLE), -999)
    END AS as_number
FROM cells
