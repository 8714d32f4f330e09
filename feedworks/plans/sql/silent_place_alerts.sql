SELECT * REPLACE (timezone('UTC', silent_since) AS silent_since, timezone('UTC', resumed_at) AS resumed_at)
FROM (
    SELECT
        location, country_code, msg_time AS silent_since,
        lead(msg_time) OVER (PARTITION BY location, country_code ORDER BY msg_time) AS resumed_at
    FROM case_reports
    WHERE location <> '' AND country_code <> ''
)
WHERE epoch_us(coalesce(resumed_at, (SELECT max(msg_time) FROM case_messages))) - epoch_us(silent_since)
    > 72 * 3600000000
