-- The text of each post message that contains the marker.
SELECT msg_time, TRY_CAST(payload AS JSON) ->> 'text' AS text
FROM (SELECT msg_time, decode(msg_value, 'replace') AS payload FROM post_messages)
WHERE contains(payload, 'created_at')
