-- The records of the geocode files. An unreadable line gives one row of nulls.
SELECT
    object_key,
    body ->> 'api_timestamp' AS api_timestamp,
    body ->> 'city' AS city,
    body ->> 'countryCode' AS countryCode,
    body ->> 'countryName' AS countryName,
    body ->> 'latitude' AS latitude,
    body ->> 'longitude' AS longitude,
    body ->> 'postalCode' AS postalCode
FROM json_records
WHERE bucket = 'drop-geo' AND contains(object_key, '.json')
