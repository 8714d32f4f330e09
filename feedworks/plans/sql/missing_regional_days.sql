SELECT
    country, province, AdminRegion2 AS district,
    lag(report_date) OVER (PARTITION BY country, province, AdminRegion2 ORDER BY report_date) + 1 AS first_missing,
    report_date - 1 AS last_missing, CAST(report_date - first_missing AS INTEGER) AS missing_days
FROM dated_areas
QUALIFY missing_days > 0
