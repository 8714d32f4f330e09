SELECT
    bucket,
    regexp_extract(object_key, '^([^/]*)/', 1) AS folder,
    lower(regexp_extract(object_key, '\.([^./]*)$', 1)) AS extension,
    count(*) AS files,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    max(size_bytes) AS largest_bytes,
    timezone('UTC', min(modified_at)) AS oldest,
    timezone('UTC', max(modified_at)) AS newest
FROM landed_files
GROUP BY ALL
