SELECT
    feed, decode(msg_key, 'replace') AS hot_key, count(*) AS messages,
    CAST(sum(count(*)) OVER (PARTITION BY feed) AS BIGINT) AS keyed_messages
FROM all_messages
WHERE msg_key IS NOT NULL
GROUP BY feed, msg_key
QUALIFY messages * 100 >= keyed_messages
