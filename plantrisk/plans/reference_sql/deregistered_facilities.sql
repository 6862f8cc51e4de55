WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1)
SELECT EPAFacilityID, FacilityName AS Name, FacilityState AS State, substr(DeRegistrationDate, 1, 10) AS LatestDeregDate,
       substr(DeRegistrationEffectiveDate, 1, 10) AS LatestDeregEffDate
FROM lf WHERE DeRegistrationDate IS NOT NULL
