SELECT * EXCLUDE (written), CAST(written - list_count([
    report_id, year(report_date), confirmed, confirmed_change, deaths, deaths_change, recovered, recovered_change,
    latitude, longitude
]) AS INTEGER) AS bad_fields
FROM (
    SELECT
        TRY_CAST(regexp_extract(r.ID, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS report_id,
        CASE WHEN regexp_full_match(Updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND Updated NOT LIKE '%0000'
            THEN CAST(try_strptime(Updated, '%m/%d/%Y') AS DATE) END AS report_date,
        TRY_CAST(regexp_extract(r.Confirmed, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS confirmed,
        TRY_CAST(regexp_extract(r.ConfirmedChange, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS confirmed_change,
        TRY_CAST(regexp_extract(r.Deaths, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS deaths,
        TRY_CAST(regexp_extract(r.DeathsChange, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS deaths_change,
        TRY_CAST(regexp_extract(r.Recovered, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS recovered,
        TRY_CAST(regexp_extract(r.RecoveredChange, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS recovered_change,
        TRY_CAST(regexp_extract(r.Latitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS latitude,
        TRY_CAST(regexp_extract(r.Longitude, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) AS longitude,
        ISO2 AS iso2, ISO3 AS iso3, Country_Region AS country_region,
        AdminRegion1 AS admin_region1, AdminRegion2 AS admin_region2,
        list_count([
            r.ID, r.Updated, r.Confirmed, r.ConfirmedChange, r.Deaths, r.DeathsChange, r.Recovered, r.RecoveredChange,
            r.Latitude, r.Longitude
        ]) AS written
    FROM regional_file_rows r
)
