WITH naics AS (
  SELECT p.FacilityID AS SubmissionID, string_agg(DISTINCT n.NAICSCode, ' • ' ORDER BY n.NAICSCode) AS NAICSCodes
  FROM raw_processes p LEFT JOIN raw_process_naics n ON n.ProcessID = p.ProcessID GROUP BY p.FacilityID),
held AS (
  SELECT p.FacilityID AS SubmissionID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS Chemicals
  FROM raw_processes p JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID
  JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID WHERE lk.ChemicalID <> 0 GROUP BY p.FacilityID),
released AS (
  SELECT SubmissionID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
  FROM (SELECT a.FacilityID AS SubmissionID, lk.ChemicalName, c.QuantityReleased AS Quantity
        FROM raw_accidents a LEFT JOIN raw_accident_chemicals c ON a.AccidentHistoryID = c.AccidentHistoryID
        LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID) GROUP BY SubmissionID),
counts AS (
  SELECT FacilityID AS SubmissionID, count(*) AS NumAccidents, substr(max(AccidentDate), 1, 10) AS LatestAccidentDate
  FROM raw_accidents GROUP BY FacilityID),
sub AS (
  SELECT f.FacilityID AS SubmissionID, substr(f.ReceiptDate, 1, 10) AS ReceiptDate,
         substr(f.CompletionCheckDate, 1, 10) AS ValidationDate, substr(f.DeRegistrationDate, 1, 10) AS DeregDate,
         substr(f.DeRegistrationEffectiveDate, 1, 10) AS DeregEffDate, f.SubmissionType AS SubType,
         r.Description AS SubReason, f.EPAFacilityID, f.FacilityName AS FacName, f.FacilityLatDecDegs AS FacLat,
         f.FacilityLongDecDegs AS FacLng, f.FRS_Lat AS FRSLat, f.FRS_Long AS FRSLng, f.FTE AS FacFTE,
         f.ParentCompanyName AS FacCompany1, f.Company2Name AS FacCompany2, f.OperatorName AS FacOperator,
         naics.NAICSCodes, held.Chemicals, released.AccidentChemicals,
         coalesce(counts.NumAccidents, 0) AS NumAccidents, counts.LatestAccidentDate,
         f.FacilityStr1 AS Addr1, f.FacilityStr2 AS Addr2, f.FacilityCity AS City, f.FacilityState AS State,
         f.FacilityZipCode AS ZipCode, f.FacilityCountyFIPS AS CountyFIPS
  FROM raw_filings f
  LEFT JOIN lkp_reasons r ON r.LookupCode = f.RMPSubmissionReasonCode
  LEFT JOIN naics ON naics.SubmissionID = f.FacilityID
  LEFT JOIN held ON held.SubmissionID = f.FacilityID
  LEFT JOIN released ON released.SubmissionID = f.FacilityID
  LEFT JOIN counts ON counts.SubmissionID = f.FacilityID),
ranked AS (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
           ORDER BY ValidationDate DESC NULLS LAST, ReceiptDate DESC NULLS LAST, SubmissionID DESC) AS rn,
           count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM sub)
SELECT EPAFacilityID, FacName AS Name, FacCompany1 AS LatestCompany1, FacCompany2 AS LatestCompany2,
       FacOperator AS LatestOperator, Addr1, Addr2, City, State, ZipCode, CountyFIPS, FacLat AS Lat, FacLng AS Lng,
       CASE WHEN EPAFacilityID IS NULL THEN NULL ELSE n END AS NumSubmissions,
       ValidationDate AS LatestValidationDate, ReceiptDate AS LatestReceiptDate, DeregDate AS LatestDeregDate,
       DeregEffDate AS LatestDeregEffDate, NAICSCodes AS NAICSCodesInLatest, Chemicals AS ChemicalsInLatest,
       AccidentChemicals AS AccidentChemicalsInLatest, NumAccidents AS NumAccidentsInLatest
FROM ranked WHERE rn = 1
