SELECT *, action = 'conflict' AS remains
FROM triaged_files
