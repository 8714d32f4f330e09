SELECT msg_partition, msg_offset, location, country_code, max(eventTimeLong) OVER (
    PARTITION BY location, country_code
    ORDER BY msg_time, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) - eventTimeLong AS behind_ms
FROM credible_reports
QUALIFY behind_ms > 0
