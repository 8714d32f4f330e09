SELECT * EXCLUDE (object_key, modified_at, line_no)
FROM regional_file_rows
