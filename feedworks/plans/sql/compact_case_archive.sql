SELECT
    CASE WHEN eventTimeLong >= 0 AND eventTimeLong < epoch_ms(TIMESTAMP '2100-01-01')
        THEN DATE '1970-01-01' + CAST(eventTimeLong // 86400000 AS INTEGER) END AS event_date,
    count(*) AS row_count,
    CAST(sum(confirmed) AS BIGINT) AS confirmed_sum,
    CAST(ceil(count(*) / 5000000) AS BIGINT) AS file_count
FROM case_reports
GROUP BY ALL
