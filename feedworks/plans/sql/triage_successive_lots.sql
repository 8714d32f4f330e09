SELECT source, run_no, action, count(object_key) FILTER (action = 'move') AS rows_written
FROM (
    SELECT
        object_key AS source,
        CASE WHEN modified_at < TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
        CASE WHEN contains(object_key, '.json') THEN string_split(object_key, '/')[-1] END AS name,
        CASE
            WHEN name IS NULL THEN 'purge'
            WHEN object_key = max(object_key) OVER (PARTITION BY run_no, name) THEN 'move'
            ELSE 'conflict'
        END AS action
    FROM landed_files
    WHERE bucket = 'drop-geo'
) LEFT JOIN landed_geocodes ON object_key = source
GROUP BY ALL
