SELECT bucket, object_key, first_notice, coalesce(records, 0) AS rows_loaded
FROM (SELECT bucket, object_key, timezone('UTC', min(sent_at)) AS first_notice FROM announcements GROUP BY ALL)
SEMI JOIN landed_files USING (bucket, object_key)
LEFT JOIN (
    SELECT 'drop-regional' AS bucket, object_key, count(*) AS records FROM regional_file_rows GROUP BY ALL
    UNION ALL SELECT 'drop-daily', object_key, count(*) FROM daily_records GROUP BY ALL
    UNION ALL SELECT 'drop-travel', object_key, count(*) FROM travel_records GROUP BY ALL
) USING (bucket, object_key)
WHERE bucket IN ('drop-regional', 'drop-daily', 'drop-travel')
