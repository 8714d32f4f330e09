-- The records of daily counts that have a country.
SELECT
    object_key, modified_at, line_no, record_no,
    body ->> 'Country' AS Country,
    body ->> 'Province' AS Province,
    CASE WHEN json_type(body, 'Date') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'Date' AS BIGINT) END AS epoch_date,
    body ->> 'Type' AS Type,
    CASE WHEN json_type(body, 'Count') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'Count' AS BIGINT) END AS type_count,
    TRY_CAST(CAST(body -> 'Difference' AS VARCHAR) AS DOUBLE) AS Difference,
    body ->> 'Source' AS Source,
    CASE WHEN json_type(body, 'Country Latest') LIKE '%BIGINT'
        THEN TRY_CAST(body ->> 'Country Latest' AS BIGINT) END AS Country_Latest,
    TRY_CAST(CAST(body -> 'Latitude' AS VARCHAR) AS DOUBLE) AS Latitude,
    TRY_CAST(CAST(body -> 'Longitude' AS VARCHAR) AS DOUBLE) AS Longitude
FROM json_records
WHERE bucket = 'drop-daily' AND Country IS NOT NULL
