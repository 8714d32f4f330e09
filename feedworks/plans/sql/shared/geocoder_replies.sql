-- Each geocode message's arrival and its fields as text.
SELECT
    msg_time, msg_partition, msg_offset,
    body ->> 'city' AS city,
    body ->> 'countryCode' AS countryCode,
    body ->> 'postalCode' AS postalCode,
    body ->> 'countryName' AS countryName,
    body ->> 'lat' AS latitude,
    body ->> 'long' AS longitude
FROM (SELECT *, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM geocode_messages)
