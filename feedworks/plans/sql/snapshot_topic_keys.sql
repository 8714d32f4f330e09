SELECT msg_partition, msg_offset, decode(msg_key, 'replace') AS key, decode(msg_value, 'replace') AS value
FROM case_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL
