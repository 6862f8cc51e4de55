SELECT FacilityID AS SubmissionID, EPAFacilityID,
       substr(ReceiptDate, 1, 10) AS ReceiptDate, substr(CompletionCheckDate, 1, 10) AS ValidationDate,
       substr(DeRegistrationDate, 1, 10) AS DeregDate, substr(DeRegistrationEffectiveDate, 1, 10) AS DeregEffDate,
       SubmissionType AS SubType, RMPSubmissionReasonCode AS SubReasonCode, FacilityName AS FacName,
       FacilityLatDecDegs AS FacLat, FacilityLongDecDegs AS FacLng, FRS_Lat AS FRSLat, FRS_Long AS FRSLng,
       FTE AS FacFTE, ParentCompanyName AS FacCompany1, Company2Name AS FacCompany2, OperatorName AS FacOperator,
       FacilityStr1 AS Addr1, FacilityStr2 AS Addr2, FacilityCity AS City, FacilityState AS State,
       FacilityZipCode AS ZipCode, FacilityCountyFIPS AS CountyFIPS
FROM raw_filings
