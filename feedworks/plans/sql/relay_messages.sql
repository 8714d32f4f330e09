SELECT decode(msg_key, 'replace') AS key, decode(msg_value, 'replace') AS value
FROM case_messages
