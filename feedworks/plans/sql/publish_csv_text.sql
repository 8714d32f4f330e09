SELECT CAST(NULL AS VARCHAR) AS key, fields[2] AS value
FROM csv_lines
WHERE bucket = 'drop-text'
