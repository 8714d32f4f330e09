SELECT
    employee_id, city, past.data AS notice_then, latest.data AS notice_now,
    timezone('UTC', latest.valid_from) AS notice_since
FROM loaded_employees
LEFT JOIN travel_versions past
    ON past.location = city AND past.valid_from <= updated_at AND coalesce(past.valid_to, 'infinity') > updated_at
LEFT JOIN travel_versions latest ON latest.location = city AND latest.valid_to IS NULL
