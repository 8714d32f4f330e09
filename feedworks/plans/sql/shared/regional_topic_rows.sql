-- Each regional message's arrival and its fifteen text fields.
SELECT
    msg_time, msg_partition, msg_offset,
    body ->> 'ID' AS ID,
    body ->> 'Updated' AS Updated,
    body ->> 'Confirmed' AS Confirmed,
    body ->> 'ConfirmedChange' AS ConfirmedChange,
    body ->> 'Deaths' AS Deaths,
    body ->> 'DeathsChange' AS DeathsChange,
    body ->> 'Recovered' AS Recovered,
    body ->> 'RecoveredChange' AS RecoveredChange,
    body ->> 'Latitude' AS Latitude,
    body ->> 'Longitude' AS Longitude,
    body ->> 'ISO2' AS ISO2,
    body ->> 'ISO3' AS ISO3,
    body ->> 'Country_Region' AS Country_Region,
    body ->> 'AdminRegion1' AS AdminRegion1,
    body ->> 'AdminRegion2' AS AdminRegion2
FROM (SELECT *, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM regional_messages)
