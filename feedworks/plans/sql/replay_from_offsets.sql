SELECT * EXCLUDE (msg_time)
FROM case_reports
QUALIFY msg_offset
    >= min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00') OVER (PARTITION BY msg_partition)
