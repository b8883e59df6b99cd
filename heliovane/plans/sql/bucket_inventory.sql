-- Every object with the parts of its key and its size.
SELECT
    object_key,
    if(len(parts) > 1, parts[1], NULL) AS product,
    CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[2], '[0-9]{10}') AND parts[2][:4] <> '0000'
        THEN try_strptime(parts[2], '%Y%m%d%H')
    END AS issue_time,
    parts[-1] AS file_name,
    coalesce(strlen(content), 0) AS size_bytes,
    modified_time,
    ends_with(object_key, '.csv') AND size_bytes > 0 AS loadable
FROM (SELECT *, string_split(object_key, '/') AS parts FROM bucket_objects)
