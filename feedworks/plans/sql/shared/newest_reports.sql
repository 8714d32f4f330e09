-- Each place's newest credible report.
SELECT *
FROM credible_reports
QUALIFY row_number() OVER (
    PARTITION BY location, country_code ORDER BY eventTimeLong DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
