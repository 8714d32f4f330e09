-- The rows below the header of each regional CSV file.
SELECT
    object_key, modified_at, line_no,
    fields[1] AS ID, fields[2] AS Updated, fields[3] AS Confirmed, fields[4] AS ConfirmedChange,
    fields[5] AS Deaths, fields[6] AS DeathsChange, fields[7] AS Recovered, fields[8] AS RecoveredChange,
    fields[9] AS Latitude, fields[10] AS Longitude, fields[11] AS ISO2, fields[12] AS ISO3,
    fields[13] AS Country_Region, fields[14] AS AdminRegion1, fields[15] AS AdminRegion2
FROM csv_lines
WHERE bucket = 'drop-regional' AND line_no > 1
