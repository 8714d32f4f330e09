SELECT bucket, field_name, CASE coalesce(list_sort(list(DISTINCT kind) FILTER (kind <> 'null')), [])
    WHEN ['integer'] THEN 'bigint'
    WHEN ['float'] THEN 'double'
    WHEN ['float', 'integer'] THEN 'double'
    WHEN ['boolean'] THEN 'boolean'
    WHEN ['object'] THEN 'struct'
    WHEN ['array'] THEN 'array'
    ELSE 'string'
END AS data_type, count(*) FILTER (kind <> 'null') AS filled
FROM (
    SELECT bucket, key AS field_name, CASE
        WHEN type LIKE '%BIGINT' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'float'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS kind
    FROM json_records, LATERAL json_each(body)
    WHERE bucket IN ('drop-daily', 'drop-geo') AND contains(object_key, '.json')
)
GROUP BY bucket, field_name
