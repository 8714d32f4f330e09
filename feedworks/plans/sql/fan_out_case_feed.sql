SELECT
    country_code, count(msg_offset) AS archived, count(msg_offset) AS published, count(country_name) AS named,
    count(location) AS stored, CAST(sum(confirmed) AS BIGINT) AS stored_confirmed
FROM (
    SELECT country_code, msg_offset, country_name FROM enriched_reports
    UNION ALL BY NAME
    SELECT country_code, location, confirmed FROM upserted_cases
)
GROUP BY ALL
