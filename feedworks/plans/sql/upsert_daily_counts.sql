SELECT *
FROM daily_values
