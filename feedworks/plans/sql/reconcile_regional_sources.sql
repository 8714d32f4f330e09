SELECT ID, CASE
    WHEN NOT was_sent THEN 'file_only'
    WHEN NOT was_filed THEN 'topic_only'
    WHEN differing = '' THEN 'same'
    ELSE 'different'
END AS status, CASE WHEN status = 'different' THEN differing END AS differing_fields
FROM (
    SELECT ID, filed.origin IS NOT NULL AS was_filed, sent.origin IS NOT NULL AS was_sent, concat_ws(
        ',',
        CASE WHEN filed.Updated IS DISTINCT FROM sent.Updated THEN 'Updated' END,
        CASE WHEN filed.Confirmed IS DISTINCT FROM sent.Confirmed THEN 'Confirmed' END,
        CASE WHEN filed.ConfirmedChange IS DISTINCT FROM sent.ConfirmedChange THEN 'ConfirmedChange' END,
        CASE WHEN filed.Deaths IS DISTINCT FROM sent.Deaths THEN 'Deaths' END,
        CASE WHEN filed.DeathsChange IS DISTINCT FROM sent.DeathsChange THEN 'DeathsChange' END,
        CASE WHEN filed.Recovered IS DISTINCT FROM sent.Recovered THEN 'Recovered' END,
        CASE WHEN filed.RecoveredChange IS DISTINCT FROM sent.RecoveredChange THEN 'RecoveredChange' END,
        CASE WHEN filed.Latitude IS DISTINCT FROM sent.Latitude THEN 'Latitude' END,
        CASE WHEN filed.Longitude IS DISTINCT FROM sent.Longitude THEN 'Longitude' END,
        CASE WHEN filed.ISO2 IS DISTINCT FROM sent.ISO2 THEN 'ISO2' END,
        CASE WHEN filed.ISO3 IS DISTINCT FROM sent.ISO3 THEN 'ISO3' END,
        CASE WHEN filed.Country_Region IS DISTINCT FROM sent.Country_Region THEN 'Country_Region' END,
        CASE WHEN filed.AdminRegion1 IS DISTINCT FROM sent.AdminRegion1 THEN 'AdminRegion1' END,
        CASE WHEN filed.AdminRegion2 IS DISTINCT FROM sent.AdminRegion2 THEN 'AdminRegion2' END
    ) AS differing
    FROM (SELECT * FROM regional_versions WHERE origin = 'file') filed
    FULL JOIN (SELECT * FROM regional_versions WHERE origin = 'topic') sent USING (ID)
)
