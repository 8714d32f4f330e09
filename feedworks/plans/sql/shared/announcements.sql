-- One row per record of a storage notice that names a file.
SELECT
    notice_id, sent_at, record_no,
    record ->> '$.s3.bucket.name' AS bucket,
    url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key
FROM (
    SELECT *, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_no, unnest(records) AS record
    FROM (SELECT *, json_extract(TRY_CAST(payload AS JSON), '$.Records[*]') AS records FROM arrival_notices)
)
WHERE bucket IS NOT NULL AND object_key IS NOT NULL
