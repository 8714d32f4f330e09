-- The version of each regional report that stands: any message beats any file.
SELECT *
FROM regional_versions
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY origin = 'topic' DESC) = 1
