-- The case table once the last report to arrive has replaced each key's row.
SELECT location, country_code, country_name, latitude, longitude, confirmed, dead
FROM (SELECT * FROM case_store UNION ALL BY NAME SELECT * FROM enriched_reports)
WHERE location IS NOT NULL AND country_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location, country_code ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC
) = 1
