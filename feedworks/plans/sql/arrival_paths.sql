SELECT notice_id, record_no, 's3a://' || bucket || '/' || object_key AS path
FROM announcements
