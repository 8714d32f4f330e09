-- The card messages that have at least eleven fields.
SELECT
    msg_time, msg_partition, msg_offset, value, fields[1] AS cc_num, fields[11] AS is_fraud,
    TRY_CAST(regexp_extract(fields[11], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS flag
FROM (SELECT *, decode(msg_value, 'replace') AS value, string_split(value, '|') AS fields FROM card_messages)
WHERE len(fields) >= 11
