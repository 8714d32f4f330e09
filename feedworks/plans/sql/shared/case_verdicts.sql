-- The first thing wrong with each case message, or ok.
SELECT msg_partition, msg_offset, CASE
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
    WHEN json_type(TRY_CAST(decode(msg_value, 'replace') AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN (location <> '' AND country_code <> '') IS NOT TRUE THEN 'missing_key'
    WHEN (confirmed >= 0 AND dead >= 0) IS NOT TRUE THEN 'bad_count'
    WHEN (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0))
        IS NOT TRUE THEN 'bad_position'
    WHEN (CAST(eventTimeLong AS HUGEINT) * 1000 - epoch_us(msg_time) BETWEEN -30 * 86400000000 AND 3600000000)
        IS NOT TRUE THEN 'bad_time'
    ELSE 'ok'
END AS verdict
FROM case_reports JOIN case_messages USING (msg_time, msg_partition, msg_offset)
