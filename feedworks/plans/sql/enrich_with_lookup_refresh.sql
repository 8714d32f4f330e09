SELECT msg_partition, msg_offset, location, country_code, CASE
    WHEN msg_time < TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN original.country_name ELSE edited.country_name
END AS country_name
FROM case_reports
LEFT JOIN country_lookup original USING (country_code)
LEFT JOIN edited_lookup edited USING (country_code)
