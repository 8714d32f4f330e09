SELECT msg_partition, msg_offset, decode(msg_key, 'replace') AS key, decode(msg_value, 'replace') AS value
FROM case_messages
WINDOW copies AS (PARTITION BY msg_key, msg_value ORDER BY msg_time, msg_partition, msg_offset)
QUALIFY coalesce(epoch_us(msg_time) - epoch_us(lag(msg_time) OVER copies) > 86400000000, true)
