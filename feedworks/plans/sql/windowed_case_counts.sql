SELECT
    make_timestamp(eventTimeLong // 3600000 * 3600000000) AS window_start, country_code, country_name,
    count(*) AS reports, max(velocity_confirmed) AS max_velocity
FROM case_reports LEFT JOIN country_lookup USING (country_code)
WHERE CAST(eventTimeLong AS HUGEINT) * 1000 - epoch_us(msg_time) BETWEEN -86400000000 AND 3600000000
GROUP BY ALL
