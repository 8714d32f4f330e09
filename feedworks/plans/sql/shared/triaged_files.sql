-- What the triage does with each incoming geocode file.
SELECT source, target, CASE
    WHEN target IS NULL THEN 'purge'
    WHEN source = max(source) OVER (PARTITION BY target) THEN 'move'
    ELSE 'conflict'
END AS action
FROM (
    SELECT
        object_key AS source,
        CASE WHEN contains(object_key, '.json') THEN 'processed/geo/' || string_split(object_key, '/')[-1] END AS target
    FROM landed_files
    WHERE bucket = 'drop-geo' AND starts_with(object_key, 'in')
)
