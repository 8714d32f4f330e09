SELECT
    feed, msg_partition,
    lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing, timezone('UTC', msg_time) AS resumed_at
FROM all_messages
QUALIFY missing > 0
