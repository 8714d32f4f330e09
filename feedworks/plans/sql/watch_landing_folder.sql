SELECT * EXCLUDE (object_key, modified_at, line_no), object_key AS source_key
FROM regional_file_rows
