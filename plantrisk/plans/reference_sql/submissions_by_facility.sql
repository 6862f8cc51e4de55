SELECT EPAFacilityID, count(*) AS NumSubmissions FROM raw_filings GROUP BY EPAFacilityID
