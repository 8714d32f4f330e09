SELECT
    country_code || ':' || location AS key,
    CASE WHEN key IS NOT NULL
        THEN row_number() OVER (PARTITION BY key ORDER BY eventTimeLong NULLS FIRST, msg_partition, msg_offset)
    END AS key_position,
    * EXCLUDE (msg_time, msg_partition, msg_offset),
    concat_ws(
        ',',
        CASE WHEN location IS NOT NULL THEN 'location' END,
        CASE WHEN country_code IS NOT NULL THEN 'country_code' END,
        CASE WHEN latitude IS NOT NULL THEN 'latitude' END,
        CASE WHEN longitude IS NOT NULL THEN 'longitude' END,
        CASE WHEN confirmed IS NOT NULL THEN 'confirmed' END,
        CASE WHEN dead IS NOT NULL THEN 'dead' END,
        CASE WHEN recovered IS NOT NULL THEN 'recovered' END,
        CASE WHEN velocity_confirmed IS NOT NULL THEN 'velocity_confirmed' END,
        CASE WHEN velocity_dead IS NOT NULL THEN 'velocity_dead' END,
        CASE WHEN velocity_recovered IS NOT NULL THEN 'velocity_recovered' END,
        CASE WHEN updated_date IS NOT NULL THEN 'updated_date' END,
        CASE WHEN eventTimeLong IS NOT NULL THEN 'eventTimeLong' END
    ) AS json_fields
FROM case_reports
