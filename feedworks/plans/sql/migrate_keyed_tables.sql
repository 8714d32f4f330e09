SELECT
    table_name, column_name,
    count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT CASE WHEN value = '-0.0' AND column_name LIKE '%itude' THEN '0.0' ELSE value END) AS distinct_values,
    'password=***,user=reader' AS source_options, 'compression=zstd,password=***,user=writer' AS target_options
FROM (
    SELECT 'country_lookup' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country_lookup) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'case_store' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM case_store) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'employee_store' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_store) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
GROUP BY ALL
