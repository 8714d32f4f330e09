SELECT msg_partition, msg_offset, location, city, postalCode AS postal_code
FROM case_reports LEFT JOIN (
    SELECT latitude, longitude, city, postalCode
    FROM located_replies
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
) USING (latitude, longitude)
