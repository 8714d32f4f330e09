SELECT
    source,
    'done/geo/' || string_split(source, '/')[-1] AS done_key,
    count(object_key) AS rows_written,
    count(object_key) FILTER (
        coalesce(api_timestamp, city, countryCode, countryName, latitude, longitude, postalCode) IS NULL
    ) AS null_rows
FROM triaged_files LEFT JOIN landed_geocodes ON object_key = source
WHERE action = 'move'
GROUP BY ALL
