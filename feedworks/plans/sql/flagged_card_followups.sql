SELECT msg_partition, msg_offset, cc_num, max(CASE WHEN flag = 1 THEN timezone('UTC', msg_time) END) OVER (
    PARTITION BY cc_num ORDER BY msg_time, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS flagged_at
FROM card_payments
WHERE cc_num <> ''
QUALIFY epoch_us(msg_time) - epoch_us(flagged_at) <= 86400000000
