SELECT
    employee_id,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN differing END AS changed_columns,
    incoming_rows
FROM (
    SELECT loaded.employee_id, incoming_rows, kept.employee_id IS NULL AS is_new, concat_ws(
        ',',
        CASE WHEN loaded.employee_name IS DISTINCT FROM kept.employee_name THEN 'employee_name' END,
        CASE WHEN loaded.city IS DISTINCT FROM kept.city THEN 'city' END,
        CASE WHEN loaded.country_code IS DISTINCT FROM kept.country_code THEN 'country_code' END,
        CASE WHEN loaded.latitude IS DISTINCT FROM kept.latitude THEN 'latitude' END,
        CASE WHEN loaded.longitude IS DISTINCT FROM kept.longitude THEN 'longitude' END,
        CASE WHEN loaded.updated_at IS DISTINCT FROM kept.updated_at THEN 'updated_at' END
    ) AS differing
    FROM winning_exports loaded LEFT JOIN employee_store kept ON kept.employee_id = loaded.employee_id
)
