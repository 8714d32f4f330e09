SELECT
    post_date, CAST(row_number() OVER (PARTITION BY post_date ORDER BY count(*) DESC, tag) AS INTEGER) AS tag_rank,
    tag, count(*) AS posts
FROM (
    SELECT CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS post_date, unnest(list_distinct(
        list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda tag: lower(tag))
    )) AS tag
    FROM post_texts
)
GROUP BY post_date, tag
QUALIFY tag_rank <= 10
