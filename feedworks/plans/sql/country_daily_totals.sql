SELECT
    report_date, country_code, country_name, count(*) AS places,
    CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(dead) AS BIGINT) AS dead
FROM (
    SELECT report_date, country_code, confirmed, dead
    FROM (SELECT DISTINCT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS report_date FROM case_messages)
    JOIN credible_reports ON eventTimeLong < epoch_ms(report_date + 1)
    QUALIFY row_number() OVER (
        PARTITION BY report_date, location, country_code
        ORDER BY eventTimeLong DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
) LEFT JOIN country_lookup USING (country_code)
GROUP BY ALL
