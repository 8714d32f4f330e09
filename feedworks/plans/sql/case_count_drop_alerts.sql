SELECT msg_partition, msg_offset, location, country_code, lag(confirmed) OVER (
    PARTITION BY location, country_code ORDER BY msg_time, msg_partition, msg_offset
) AS previous_confirmed, confirmed
FROM (
    SELECT *
    FROM credible_reports
    WHERE confirmed IS NOT NULL
    QUALIFY eventTimeLong = max(eventTimeLong) OVER (
        PARTITION BY location, country_code ORDER BY msg_time, msg_partition, msg_offset
    )
)
QUALIFY previous_confirmed > confirmed
