SELECT
    bucket, object_key,
    first_value(object_key) OVER (PARTITION BY bucket, content ORDER BY modified_at, object_key) AS original_key,
    count(*) OVER (PARTITION BY bucket, content) AS copies
FROM landed_files
WHERE octet_length(content) > 0
QUALIFY object_key <> original_key
