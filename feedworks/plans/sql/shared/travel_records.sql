-- The travel notices. An unreadable file gives one row of nulls.
SELECT object_key, modified_at, record_no, body ->> 'location' AS location, body ->> 'data' AS data
FROM json_records
WHERE bucket = 'drop-travel'
