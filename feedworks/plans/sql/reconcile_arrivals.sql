SELECT bucket, object_key, CASE
    WHEN size_bytes IS NULL THEN 'missing'
    WHEN count(notice_id) = 0 THEN 'unannounced'
    WHEN count(DISTINCT notice_id) = 1 THEN 'ok'
    ELSE 'repeated'
END AS status, count(DISTINCT notice_id) AS notices, timezone('UTC', min(sent_at)) AS first_notice, size_bytes
FROM announcements FULL JOIN landed_files USING (bucket, object_key)
GROUP BY bucket, object_key, size_bytes
