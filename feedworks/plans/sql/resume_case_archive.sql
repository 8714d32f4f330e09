SELECT
    run_no, msg_partition, count(*) AS archived_rows, max(msg_offset) AS last_offset,
    CAST(sum(confirmed) AS BIGINT) AS confirmed_sum
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM case_reports)
WHERE run_no > 1 OR msg_time < TIMESTAMPTZ '2024-03-25 00:00:00+00'
GROUP BY ALL
