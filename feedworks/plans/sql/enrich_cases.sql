SELECT * EXCLUDE (msg_time, msg_partition, msg_offset), concat_ws(
    ',',
    CASE WHEN location IS NOT NULL THEN 'location' END,
    CASE WHEN country_code IS NOT NULL THEN 'country_code' END,
    CASE WHEN country_name IS NOT NULL THEN 'country_name' END,
    CASE WHEN latitude IS NOT NULL THEN 'latitude' END,
    CASE WHEN longitude IS NOT NULL THEN 'longitude' END,
    CASE WHEN confirmed IS NOT NULL THEN 'confirmed' END,
    CASE WHEN dead IS NOT NULL THEN 'dead' END
) AS json_fields
FROM enriched_reports
