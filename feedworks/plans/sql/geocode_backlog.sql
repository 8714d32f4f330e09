SELECT latitude, longitude, count(*) AS reports, timezone('UTC', min(msg_time)) AS first_seen
FROM case_reports
ANTI JOIN located_replies USING (latitude, longitude)
ANTI JOIN (
    SELECT
        TRY_CAST(regexp_extract(latitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS latitude,
        TRY_CAST(regexp_extract(longitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS longitude
    FROM landed_geocodes
) USING (latitude, longitude)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
