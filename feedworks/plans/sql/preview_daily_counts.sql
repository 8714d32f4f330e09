SELECT * EXCLUDE (object_key, modified_at, line_no, record_no), count(*) OVER () AS row_count
FROM daily_records
ORDER BY ALL NULLS FIRST
LIMIT 5
