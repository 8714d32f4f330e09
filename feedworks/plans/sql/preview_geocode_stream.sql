SELECT field_name, records, filled
FROM (SELECT count(*) AS records, count(COLUMNS(*)) FROM geocoder_replies)
UNPIVOT (filled FOR field_name IN (city, countryCode, postalCode, countryName, latitude, longitude))
