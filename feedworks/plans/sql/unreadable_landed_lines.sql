SELECT bucket, object_key, count(*) AS lines, count(record_no) AS unreadable_lines
FROM file_lines
LEFT JOIN (SELECT * FROM json_records WHERE body IS NULL) USING (bucket, object_key, line_no)
WHERE bucket IN ('drop-daily', 'drop-geo') AND contains(object_key, '.json')
GROUP BY ALL
HAVING unreadable_lines > 0
