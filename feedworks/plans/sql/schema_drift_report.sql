SELECT arrival_date, field_name, json_kind, CASE
    WHEN field_name IN ('location', 'country_code', 'updated_date')
        THEN CASE WHEN json_kind IN ('null', 'string') THEN 'expected' ELSE 'wrong_type' END
    WHEN field_name IN ('latitude', 'longitude')
        THEN CASE WHEN json_kind IN ('null', 'integer', 'float') THEN 'expected' ELSE 'wrong_type' END
    WHEN field_name IN (
        'confirmed', 'dead', 'recovered', 'velocity_confirmed', 'velocity_dead', 'velocity_recovered', 'eventTimeLong'
    ) THEN CASE WHEN json_kind IN ('null', 'integer') THEN 'expected' ELSE 'wrong_type' END
    ELSE 'unknown'
END AS status, count(*) AS messages
FROM (
    SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date, key AS field_name, CASE
        WHEN type LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'float'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_kind
    FROM (SELECT msg_time, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM case_messages),
        LATERAL json_each(body)
    WHERE json_type(body) = 'OBJECT'
)
GROUP BY ALL
