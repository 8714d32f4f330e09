SELECT *, avg(new_confirmed) OVER (
    PARTITION BY country ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
) AS new_confirmed_avg7
FROM (
    SELECT
        country, report_date,
        CAST(sum(type_count) FILTER (count_type = 'Confirmed') AS BIGINT) AS confirmed,
        CAST(sum(type_count) FILTER (count_type = 'Deaths') AS BIGINT) AS deaths,
        CAST(sum(type_count) FILTER (count_type = 'Recovered') AS BIGINT) AS recovered,
        sum(difference) FILTER (count_type = 'Confirmed') AS new_confirmed
    FROM daily_values
    GROUP BY ALL
)
