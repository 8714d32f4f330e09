SELECT * EXCLUDE (msg_time, stated_time), CAST(list_filter(
    [stated_time, CAST(stated_time AS HUGEINT) * 1000, stated_time // 1000],
    lambda reading: reading * 1000 - epoch_us(msg_time) BETWEEN -30 * 86400000000 AND 3600000000
)[1] AS BIGINT) AS eventTimeLong
FROM (
    SELECT
        msg_time, msg_partition, msg_offset, verdict,
        body ->> 'location' AS location,
        body ->> 'country_code' AS country_code,
        TRY_CAST(body ->> 'latitude' AS DOUBLE) AS latitude,
        TRY_CAST(body ->> 'longitude' AS DOUBLE) AS longitude,
        TRY_CAST(regexp_extract(body ->> 'confirmed', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS confirmed,
        TRY_CAST(regexp_extract(body ->> 'dead', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS dead,
        TRY_CAST(regexp_extract(body ->> 'recovered', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS recovered,
        TRY_CAST(regexp_extract(body ->> 'velocity_confirmed', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)
            AS velocity_confirmed,
        TRY_CAST(regexp_extract(body ->> 'velocity_dead', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)
            AS velocity_dead,
        TRY_CAST(regexp_extract(body ->> 'velocity_recovered', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)
            AS velocity_recovered,
        body ->> 'updated_date' AS updated_date,
        TRY_CAST(regexp_extract(body ->> 'eventTimeLong', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) AS stated_time
    FROM (
        SELECT
            *, TRY_CAST(decode(msg_value, 'replace') AS JSON) AS parsed,
            CASE WHEN json_array_length(parsed) = 1 THEN parsed -> 0 ELSE parsed END AS body
        FROM case_verdicts JOIN case_messages USING (msg_partition, msg_offset)
        WHERE verdict <> 'ok'
    )
)
WHERE location <> '' AND country_code <> '' AND confirmed >= 0 AND dead >= 0 AND eventTimeLong IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
