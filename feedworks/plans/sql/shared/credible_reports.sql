-- The reports that name a place, with an event time from 30 days before their arrival to one hour after it.
SELECT *
FROM case_reports
WHERE location <> '' AND country_code <> ''
    AND CAST(eventTimeLong AS HUGEINT) * 1000 - epoch_us(msg_time) BETWEEN -30 * 86400000000 AND 3600000000
