SELECT *
FROM upserted_cases
