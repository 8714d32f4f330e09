-- The non-blank lines of every landed file, numbered from 1.
SELECT bucket, object_key, modified_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT *, list_filter(
        regexp_split_to_array(decode(content, 'replace'), '\r?\n'), lambda line: regexp_matches(line, '\S')
    ) AS lines
    FROM landed_files
)
