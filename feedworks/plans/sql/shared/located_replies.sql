-- The geocoder's replies with numeric coordinates, which are null unless they are written as decimals.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(latitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS latitude,
    TRY_CAST(regexp_extract(longitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS longitude
)
FROM geocoder_replies
