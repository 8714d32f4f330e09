-- One row per stretch of time in which a location's notice stayed the same.
SELECT
    location, CAST(row_number() OVER in_time AS INTEGER) AS version_no, data,
    modified_at AS valid_from, lead(modified_at) OVER in_time AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT *
        FROM travel_records
        WHERE location IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location, modified_at ORDER BY object_key DESC, record_no DESC) = 1
    )
    WINDOW notices AS (PARTITION BY location ORDER BY modified_at)
    QUALIFY row_number() OVER notices = 1 OR data IS DISTINCT FROM lag(data) OVER notices
)
WINDOW in_time AS (PARTITION BY location ORDER BY modified_at)
