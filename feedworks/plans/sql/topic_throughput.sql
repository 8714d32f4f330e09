SELECT
    feed, make_timestamp((epoch_us(msg_time) // 900000000 - quarters_back) * 900000000) AS window_start,
    count(*) AS messages, CAST(sum(size) AS BIGINT) AS value_bytes, count(*) FILTER (size = 0) AS empty_values
FROM (
    SELECT feed, msg_time, coalesce(octet_length(msg_value), 0) AS size, unnest([0, 1, 2, 3]) AS quarters_back
    FROM all_messages
)
GROUP BY ALL
