SELECT location, country_code, country_name, latitude, longitude, confirmed, dead, velocity_confirmed, eventTimeLong
FROM newest_reports LEFT JOIN country_lookup USING (country_code)
