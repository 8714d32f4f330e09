-- The exported row that wins for each employee, and how many there were.
SELECT *, count(*) OVER (PARTITION BY employee_id) AS incoming_rows
FROM employee_geo
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY updated_at DESC NULLS LAST, employee_name DESC NULLS LAST, city DESC NULLS LAST,
        country_code DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
