-- Each case message's arrival and its twelve fields. A mistyped field is null.
SELECT
    msg_time, msg_partition, msg_offset,
    body ->> 'location' AS location,
    body ->> 'country_code' AS country_code,
    TRY_CAST(CAST(body -> 'latitude' AS VARCHAR) AS DOUBLE) AS latitude,
    TRY_CAST(CAST(body -> 'longitude' AS VARCHAR) AS DOUBLE) AS longitude,
    CASE WHEN json_type(body, 'confirmed') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'confirmed' AS BIGINT) END AS confirmed,
    CASE WHEN json_type(body, 'dead') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'dead' AS BIGINT) END AS dead,
    CASE WHEN json_type(body, 'recovered') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'recovered' AS BIGINT) END AS recovered,
    CASE WHEN json_type(body, 'velocity_confirmed') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'velocity_confirmed' AS BIGINT) END AS velocity_confirmed,
    CASE WHEN json_type(body, 'velocity_dead') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'velocity_dead' AS BIGINT) END AS velocity_dead,
    CASE WHEN json_type(body, 'velocity_recovered') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'velocity_recovered' AS BIGINT) END AS velocity_recovered,
    body ->> 'updated_date' AS updated_date,
    CASE WHEN json_type(body, 'eventTimeLong') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'eventTimeLong' AS BIGINT) END AS eventTimeLong
FROM (SELECT *, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM case_messages)
