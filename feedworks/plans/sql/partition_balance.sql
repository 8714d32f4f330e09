SELECT
    feed, msg_partition, count(*) AS messages,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    timezone('UTC', max(msg_time)) AS last_message,
    count(*) / avg(count(*)) OVER (PARTITION BY feed) AS load_factor
FROM all_messages
GROUP BY feed, msg_partition
