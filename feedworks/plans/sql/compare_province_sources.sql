SELECT
    coalesce(daily.country, regional.country) AS country,
    coalesce(daily.province, regional.province) AS province,
    coalesce(daily.report_date, regional.report_date) AS report_date,
    type_count AS daily_confirmed, regional_confirmed, type_count - regional_confirmed AS gap
FROM (SELECT * FROM daily_values WHERE count_type = 'Confirmed' AND type_count IS NOT NULL) daily
FULL JOIN (
    SELECT
        country, province, report_date,
        max(TRY_CAST(regexp_extract(Confirmed, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)) AS regional_confirmed
    FROM dated_areas
    WHERE AdminRegion2 IS NULL
    GROUP BY ALL
    HAVING regional_confirmed IS NOT NULL
) regional
    ON regional.country = daily.country AND regional.province IS NOT DISTINCT FROM daily.province
    AND regional.report_date = daily.report_date
