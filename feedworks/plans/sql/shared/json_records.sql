-- One row per JSON record in the landed files. An unreadable line or document gives one row with a null body.
SELECT bucket, object_key, modified_at, line_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS body
FROM (
    SELECT
        *,
        TRY_CAST(line AS JSON) AS parsed,
        CASE json_type(parsed) WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') ELSE [parsed] END AS elements,
        CASE WHEN len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)
            THEN elements ELSE [NULL] END AS records
    FROM (
        SELECT * FROM file_lines WHERE bucket IN ('drop-daily', 'drop-geo')
        UNION ALL
        SELECT bucket, object_key, modified_at, 1, decode(content, 'replace') AS line
        FROM landed_files
        WHERE bucket = 'drop-travel' AND regexp_matches(line, '\S')
    )
)
