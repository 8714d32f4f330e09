SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at)
FROM loaded_employees
