SELECT decode(msg_key, 'replace') AS key, decode(msg_value, 'replace') AS value
FROM card_messages
WHERE msg_time >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
