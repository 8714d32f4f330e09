-- The country lookup after its edits.
SELECT * FROM country_edits
UNION ALL
SELECT * FROM country_lookup ANTI JOIN country_edits USING (country_code)
