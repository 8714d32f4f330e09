SELECT * EXCLUDE (object_key, modified_at, line_no, record_no)
FROM daily_records
