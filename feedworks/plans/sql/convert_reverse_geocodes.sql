SELECT * EXCLUDE (object_key)
FROM landed_geocodes
