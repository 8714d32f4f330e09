-- Each regional report's last version in the files and its last version in the topic. Empty fields are null.
SELECT * EXCLUDE (object_key, modified_at, line_no), 'file' AS origin
FROM regional_file_rows
WHERE ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY modified_at DESC, object_key DESC, line_no DESC) = 1
UNION ALL
SELECT nullif(COLUMNS(* EXCLUDE (msg_time, msg_partition, msg_offset)), ''), 'topic'
FROM regional_topic_rows
WHERE ID <> ''
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
