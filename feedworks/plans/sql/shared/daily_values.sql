-- The last value in file order of each series and day.
SELECT
    Country AS country, Province AS province, Type AS count_type,
    DATE '1970-01-01' + CAST(epoch_date // 86400000 AS INTEGER) AS report_date,
    type_count, Difference AS difference, object_key
FROM daily_records
WHERE Type IS NOT NULL AND epoch_date >= 0 AND epoch_date < epoch_ms(TIMESTAMP '2100-01-01')
QUALIFY row_number() OVER (
    PARTITION BY Country, Province, Type, epoch_date // 86400000
    ORDER BY modified_at DESC, object_key DESC, line_no DESC, record_no DESC
) = 1
