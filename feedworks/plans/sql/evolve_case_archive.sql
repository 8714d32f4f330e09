SELECT
    msg_partition, msg_offset,
    CASE WHEN msg_time < TIMESTAMPTZ '2024-04-08 00:00:00+00' THEN 1 ELSE 2 END AS schema_version,
    case_reports.* EXCLUDE (msg_time, msg_partition, msg_offset),
    CASE WHEN schema_version = 2 AND json_type(body, 'tested') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'tested' AS BIGINT) END AS tested
FROM case_reports JOIN (
    SELECT msg_partition, msg_offset, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS body FROM case_messages
) USING (msg_partition, msg_offset)
