SELECT
    location, country_code, coalesce(edited.country_name, kept.country_name) AS country_name,
    latitude, longitude, confirmed, dead,
    coalesce(edited.country_name, kept.country_name) IS DISTINCT FROM kept.country_name AS changed
FROM case_store kept LEFT JOIN edited_lookup edited USING (country_code)
