-- A quarter of a degree of latitude is more than 25 km, so the band rules out no place that is near enough.
SELECT employee_id, location, nearest.country_code, confirmed, distance_km
FROM loaded_employees LEFT JOIN (
    SELECT employee_id, location, place.country_code, confirmed, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(place.latitude - home.latitude) / 2), 2)
        + cos(radians(home.latitude)) * cos(radians(place.latitude))
        * pow(sin(radians(place.longitude - home.longitude) / 2), 2)
    ))) AS distance_km
    FROM (
        SELECT * FROM loaded_employees
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
    ) home JOIN (
        SELECT * FROM newest_reports
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
    ) place ON place.latitude BETWEEN home.latitude - 0.25 AND home.latitude + 0.25
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY distance_km, eventTimeLong DESC, place.country_code, location
    ) = 1
) nearest USING (employee_id)
