SELECT
    CAST(date_trunc('week', report_date) AS DATE) AS week_start,
    CASE grouping(country, province) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'world' END AS area_level,
    country, province, count(*) AS reports,
    CAST(sum(TRY_CAST(regexp_extract(ConfirmedChange, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)) AS BIGINT)
        AS new_confirmed,
    CAST(sum(TRY_CAST(regexp_extract(DeathsChange, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)) AS BIGINT) AS new_deaths
FROM dated_areas
WHERE province IS NOT NULL AND AdminRegion2 IS NULL
GROUP BY week_start, ROLLUP (country, province)
