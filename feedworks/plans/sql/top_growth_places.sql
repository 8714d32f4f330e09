SELECT
    country_code,
    CAST(row_number() OVER (PARTITION BY country_code ORDER BY velocity_confirmed DESC, location) AS INTEGER)
        AS growth_rank,
    country_name, location, velocity_confirmed, confirmed
FROM newest_reports JOIN country_lookup USING (country_code)
WHERE velocity_confirmed IS NOT NULL
QUALIFY growth_rank <= 10
