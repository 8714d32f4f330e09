SELECT CAST(NULL AS VARCHAR) AS key, decode(msg_value, 'replace') AS value
FROM post_messages
