-- The standing reports that have a country and a real date written as MM/dd/yyyy.
SELECT
    *, Country_Region AS country, AdminRegion1 AS province,
    CAST(try_strptime(Updated, '%m/%d/%Y') AS DATE) AS report_date
FROM merged_regional
WHERE country IS NOT NULL AND report_date IS NOT NULL
    AND regexp_full_match(Updated, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND Updated NOT LIKE '%0000'
