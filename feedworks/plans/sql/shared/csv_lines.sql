-- Each CSV line's fields, without enclosing quotes. An empty field is null.
SELECT bucket, object_key, modified_at, line_no, list_transform(
    regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
    lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
) AS fields
FROM file_lines
WHERE bucket IN ('drop-regional', 'drop-text')
