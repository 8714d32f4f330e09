-- The employee table after the load.
SELECT * EXCLUDE (incoming_rows) FROM winning_exports
UNION ALL
SELECT * FROM employee_store ANTI JOIN winning_exports USING (employee_id)
