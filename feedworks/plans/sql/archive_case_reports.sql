SELECT * EXCLUDE (msg_time, msg_partition, msg_offset)
FROM case_reports
