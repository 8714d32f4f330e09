-- Each case report with its country's name.
SELECT msg_time, msg_partition, msg_offset, location, country_code, country_name, latitude, longitude, confirmed, dead
FROM case_reports LEFT JOIN country_lookup USING (country_code)
