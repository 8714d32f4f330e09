SELECT
    today.country, today.province, today.count_type, today.report_date,
    today.difference AS stated_difference, today.type_count - yesterday.type_count AS actual_difference
FROM daily_values today JOIN daily_values yesterday
    ON yesterday.country = today.country AND yesterday.province IS NOT DISTINCT FROM today.province
    AND yesterday.count_type = today.count_type AND yesterday.report_date = today.report_date - 1
WHERE actual_difference IS NOT NULL AND stated_difference IS DISTINCT FROM actual_difference
