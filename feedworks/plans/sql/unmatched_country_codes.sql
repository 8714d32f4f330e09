SELECT codes.*, known.country_code AS suggested_code
FROM (
    SELECT
        country_code, count(*) AS messages, count(DISTINCT location) AS locations,
        timezone('UTC', min(msg_time)) AS first_seen, timezone('UTC', max(msg_time)) AS last_seen
    FROM case_reports ANTI JOIN country_lookup USING (country_code)
    WHERE country_code IS NOT NULL
    GROUP BY ALL
) codes
LEFT JOIN country_lookup known ON known.country_code = lower(trim(codes.country_code, ' '))
