SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at), count(*) OVER () AS row_count
FROM employee_store
ORDER BY employee_id
LIMIT 20
