SELECT run_no, target, source, CASE
    WHEN lag(content_sha256) OVER runs IS NULL THEN 'new'
    WHEN lag(content_sha256) OVER runs = content_sha256 THEN 'unchanged'
    ELSE 'refreshed'
END AS status, content_sha256
FROM (
    SELECT
        run_no,
        'raw/geo/' || string_split(object_key, '/')[-1] AS target,
        max(object_key) AS source,
        arg_max(sha256(content), object_key) AS content_sha256
    FROM landed_files JOIN (VALUES (1), (2)) AS runs (run_no) ON run_no = 2 OR NOT contains(object_key, '/retry/')
    WHERE bucket = 'drop-geo' AND starts_with(object_key, 'in') AND contains(lower(object_key), '.json')
    GROUP BY ALL
)
WINDOW runs AS (PARTITION BY target ORDER BY run_no)
