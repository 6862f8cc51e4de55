WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL)
SELECT FacilityCountyFIPS AS CountyFIPS, count(*) AS facilities,
       count(*) FILTER (WHERE DeRegistrationDate IS NULL) AS active,
       count(*) FILTER (WHERE FacilityID IN (SELECT FacilityID FROM raw_accidents WHERE FacilityID IS NOT NULL)) AS with_accidents
FROM lf GROUP BY 1
