SELECT
    report.msg_partition, report.msg_offset, reply.msg_partition AS reply_partition, reply.msg_offset AS reply_offset,
    location, city, postalCode AS postal_code
FROM case_reports report
LEFT JOIN located_replies reply
    ON reply.latitude = report.latitude AND reply.longitude = report.longitude
    AND epoch_us(reply.msg_time) BETWEEN epoch_us(report.msg_time) AND epoch_us(report.msg_time) + 3600000000
WHERE report.latitude IS NOT NULL AND report.longitude IS NOT NULL
