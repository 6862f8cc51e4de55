SELECT 'SubmissionMeta' AS view, (SELECT count(*) FROM (
SELECT FacilityID AS SubmissionID, EPAFacilityID,
       substr(ReceiptDate, 1, 10) AS ReceiptDate, substr(CompletionCheckDate, 1, 10) AS ValidationDate,
       substr(DeRegistrationDate, 1, 10) AS DeregDate, substr(DeRegistrationEffectiveDate, 1, 10) AS DeregEffDate,
       SubmissionType AS SubType, RMPSubmissionReasonCode AS SubReasonCode, FacilityName AS FacName,
       FacilityLatDecDegs AS FacLat, FacilityLongDecDegs AS FacLng, FRS_Lat AS FRSLat, FRS_Long AS FRSLng,
       FTE AS FacFTE, ParentCompanyName AS FacCompany1, Company2Name AS FacCompany2, OperatorName AS FacOperator,
       FacilityStr1 AS Addr1, FacilityStr2 AS Addr2, FacilityCity AS City, FacilityState AS State,
       FacilityZipCode AS ZipCode, FacilityCountyFIPS AS CountyFIPS
FROM raw_filings
)) AS rows
UNION ALL
SELECT 'AccidentChemicals' AS view, (SELECT count(*) FROM (
SELECT a.FacilityID AS SubmissionID, a.AccidentHistoryID, lk.ChemicalName, ac.QuantityReleased AS Quantity
FROM raw_accidents a
LEFT JOIN raw_accident_chemicals ac ON a.AccidentHistoryID = ac.AccidentHistoryID
LEFT JOIN lkp_chemicals lk ON ac.ChemicalID = lk.ChemicalID
)) AS rows
UNION ALL
SELECT 'AccidentChemicalsByAccident' AS view, (SELECT count(*) FROM (
WITH ac AS (
  SELECT a.FacilityID AS SubmissionID, a.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
  FROM raw_accidents a
  LEFT JOIN raw_accident_chemicals c ON a.AccidentHistoryID = c.AccidentHistoryID
  LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
SELECT SubmissionID, AccidentHistoryID,
       string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
FROM ac GROUP BY SubmissionID, AccidentHistoryID
)) AS rows
UNION ALL
SELECT 'AccidentEntries' AS view, (SELECT count(*) FROM (
WITH lists AS (
  SELECT AccidentHistoryID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
  FROM (SELECT c.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
        FROM raw_accident_chemicals c LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
  GROUP BY AccidentHistoryID),
entries AS (
  SELECT f.EPAFacilityID, a.FacilityID AS SubmissionID, a.AccidentHistoryID, substr(a.AccidentDate, 1, 10) AS AccidentDate,
         substr(a.AccidentTime, 1, 2) || substr(a.AccidentTime, 4, 2) AS AccidentTime, l.AccidentChemicals, a.AccidentReleaseDuration, a.NAICSCode, a.RE_Gas, a.RE_Spill, a.RE_Fire, a.RE_Explosion, a.RE_ReactiveIncident, a.RS_StorageVessel, a.RS_Piping, a.RS_ProcessVessel, a.RS_TransferHose, a.RS_Valve, a.RS_Pump, a.RS_Joint, a.OtherReleaseSource, a.WindSpeed, a.WindSpeedUnitCode, a.WindDirection, a.Temperature, a.StabilityClass, a.Precipitation, a.WeatherUnknown, a.DeathsWorkers, a.DeathsPublicResponders, a.DeathsPublic, a.InjuriesWorkers, a.InjuriesPublicResponders, a.InjuriesPublic, a.OnsitePropertyDamage, a.OffsiteDeaths, a.Hospitalization, a.MedicalTreatment, a.Evacuated, a.ShelteredInPlace, a.OffsitePropertyDamage, a.ED_Kills, a.ED_MinorDefoliation, a.ED_WaterContamination, a.ED_SoilContamination, a.ED_Other, a.InitiatingEvent, a.CF_EquipmentFailure, a.CF_HumanError, a.CF_ImproperProcedure, a.CF_Overpressurization, a.CF_UpsetCondition, a.CF_BypassCondition, a.CF_Maintenance, a.CF_ProcessDesignFailure, a.CF_UnsuitableEquipment, a.CF_UnusualWeather, a.CF_ManagementError, a.CF_Other, a.OffsiteRespondersNotify, a.CI_ImprovedEquipment, a.CI_RevisedMaintenance, a.CI_RevisedTraining, a.CI_RevisedOpProcedures, a.CI_NewProcessControls, a.CI_NewMitigationSystems, a.CI_RevisedERPlan, a.CI_ChangedProcess, a.CI_ReducedInventory, a.CI_None, a.CI_OtherType, a.CBI_Flag,
         substr(f.CompletionCheckDate, 1, 10) AS _vd, substr(f.ReceiptDate, 1, 10) AS _rd
  FROM raw_accidents a LEFT JOIN lists l ON l.AccidentHistoryID = a.AccidentHistoryID
  LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID)
SELECT * EXCLUDE (_vd, _rd) FROM entries
)) AS rows
UNION ALL
SELECT 'AccidentDateLatestSubmissions' AS view, (SELECT count(*) FROM (
WITH r AS (
  SELECT f.EPAFacilityID, substr(a.AccidentDate, 1, 10) AS AccidentDate, a.FacilityID AS SubmissionID,
         substr(f.CompletionCheckDate, 1, 10) AS ValidationDate, substr(f.ReceiptDate, 1, 10) AS ReceiptDate
  FROM raw_accidents a LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY EPAFacilityID, AccidentDate
            ORDER BY ValidationDate DESC NULLS LAST, ReceiptDate DESC NULLS LAST, SubmissionID DESC NULLS LAST) AS rn,
         max(ValidationDate) OVER (PARTITION BY EPAFacilityID, AccidentDate) AS MaxValidationDate
  FROM r)
SELECT EPAFacilityID, AccidentDate, MaxValidationDate, SubmissionID AS SubmissionIDLatest FROM ranked WHERE rn = 1
)) AS rows
UNION ALL
SELECT 'Accidents' AS view, (SELECT count(*) FROM (
WITH lists AS (
  SELECT AccidentHistoryID, string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
  FROM (SELECT c.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
        FROM raw_accident_chemicals c LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
  GROUP BY AccidentHistoryID),
entries AS (
  SELECT f.EPAFacilityID, a.FacilityID AS SubmissionID, a.AccidentHistoryID, substr(a.AccidentDate, 1, 10) AS AccidentDate,
         substr(a.AccidentTime, 1, 2) || substr(a.AccidentTime, 4, 2) AS AccidentTime, l.AccidentChemicals, a.AccidentReleaseDuration, a.NAICSCode, a.RE_Gas, a.RE_Spill, a.RE_Fire, a.RE_Explosion, a.RE_ReactiveIncident, a.RS_StorageVessel, a.RS_Piping, a.RS_ProcessVessel, a.RS_TransferHose, a.RS_Valve, a.RS_Pump, a.RS_Joint, a.OtherReleaseSource, a.WindSpeed, a.WindSpeedUnitCode, a.WindDirection, a.Temperature, a.StabilityClass, a.Precipitation, a.WeatherUnknown, a.DeathsWorkers, a.DeathsPublicResponders, a.DeathsPublic, a.InjuriesWorkers, a.InjuriesPublicResponders, a.InjuriesPublic, a.OnsitePropertyDamage, a.OffsiteDeaths, a.Hospitalization, a.MedicalTreatment, a.Evacuated, a.ShelteredInPlace, a.OffsitePropertyDamage, a.ED_Kills, a.ED_MinorDefoliation, a.ED_WaterContamination, a.ED_SoilContamination, a.ED_Other, a.InitiatingEvent, a.CF_EquipmentFailure, a.CF_HumanError, a.CF_ImproperProcedure, a.CF_Overpressurization, a.CF_UpsetCondition, a.CF_BypassCondition, a.CF_Maintenance, a.CF_ProcessDesignFailure, a.CF_UnsuitableEquipment, a.CF_UnusualWeather, a.CF_ManagementError, a.CF_Other, a.OffsiteRespondersNotify, a.CI_ImprovedEquipment, a.CI_RevisedMaintenance, a.CI_RevisedTraining, a.CI_RevisedOpProcedures, a.CI_NewProcessControls, a.CI_NewMitigationSystems, a.CI_RevisedERPlan, a.CI_ChangedProcess, a.CI_ReducedInventory, a.CI_None, a.CI_OtherType, a.CBI_Flag,
         substr(f.CompletionCheckDate, 1, 10) AS _vd, substr(f.ReceiptDate, 1, 10) AS _rd
  FROM raw_accidents a LEFT JOIN lists l ON l.AccidentHistoryID = a.AccidentHistoryID
  LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID),
ranked AS (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, AccidentDate
           ORDER BY _vd DESC NULLS LAST, _rd DESC NULLS LAST, SubmissionID DESC) AS rk
           FROM entries WHERE EPAFacilityID IS NOT NULL AND AccidentDate IS NOT NULL)
SELECT * EXCLUDE (_vd, _rd, rk) FROM ranked WHERE rk = 1
)) AS rows
UNION ALL
SELECT 'ProcessNAICSBySubmission' AS view, (SELECT count(*) FROM (
SELECT p.FacilityID AS SubmissionID,
       string_agg(DISTINCT n.NAICSCode, ' • ' ORDER BY n.NAICSCode) AS NAICSCodes
FROM raw_processes p LEFT JOIN raw_process_naics n ON n.ProcessID = p.ProcessID
GROUP BY p.FacilityID
)) AS rows
UNION ALL
SELECT 'ProcessChemicalsBySubmission' AS view, (SELECT count(*) FROM (
WITH pc AS (
  SELECT p.FacilityID AS SubmissionID, lk.ChemicalName, c.Quantity
  FROM raw_processes p
  JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID
  JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID
  WHERE lk.ChemicalID <> 0)
SELECT SubmissionID,
       string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS Chemicals
FROM pc GROUP BY SubmissionID
)) AS rows
UNION ALL
SELECT 'AccidentChemicalsBySubmission' AS view, (SELECT count(*) FROM (
WITH ac AS (
  SELECT a.FacilityID AS SubmissionID, a.AccidentHistoryID, lk.ChemicalName, c.QuantityReleased AS Quantity
  FROM raw_accidents a
  LEFT JOIN raw_accident_chemicals c ON a.AccidentHistoryID = c.AccidentHistoryID
  LEFT JOIN lkp_chemicals lk ON c.ChemicalID = lk.ChemicalID)
SELECT SubmissionID,
       string_agg(ChemicalName || ' {' || CAST(CASE WHEN isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0 THEN NULL ELSE CAST(trunc(Quantity) AS BIGINT) END AS VARCHAR) || '}', ' • ' ORDER BY Quantity DESC, ChemicalName ASC) AS AccidentChemicals
FROM ac GROUP BY SubmissionID
)) AS rows
UNION ALL
SELECT 'AccidentsBySubmission' AS view, (SELECT count(*) FROM (
SELECT FacilityID AS SubmissionID, count(*) AS NumAccidents, substr(max(AccidentDate), 1, 10) AS LatestAccidentDate
FROM raw_accidents GROUP BY FacilityID
)) AS rows
UNION ALL
SELECT 'Submissions' AS view, (SELECT count(*) FROM (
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
  LEFT JOIN counts ON counts.SubmissionID = f.FacilityID)
SELECT SubmissionID, ReceiptDate, ValidationDate, DeregDate, DeregEffDate, SubType, SubReason, EPAFacilityID,
       FacName, FacLat, FacLng, FRSLat, FRSLng, FacFTE, FacCompany1, FacCompany2, FacOperator, NAICSCodes,
       Chemicals, AccidentChemicals, NumAccidents, LatestAccidentDate
FROM sub
)) AS rows
UNION ALL
SELECT 'AccidentsByFacility' AS view, (SELECT count(*) FROM (
WITH s AS (SELECT FacilityID, substr(max(AccidentDate), 1, 10) AS LatestAccidentDate FROM raw_accidents GROUP BY FacilityID)
SELECT f.EPAFacilityID, CAST(1 AS INTEGER) AS HasAccident, max(s.LatestAccidentDate) AS LatestAccidentDate
FROM s LEFT JOIN raw_filings f ON f.FacilityID = s.FacilityID
GROUP BY f.EPAFacilityID
)) AS rows
UNION ALL
SELECT 'SubmissionsByFacility' AS view, (SELECT count(*) FROM (
SELECT EPAFacilityID, count(*) AS NumSubmissions FROM raw_filings GROUP BY EPAFacilityID
)) AS rows
UNION ALL
SELECT 'LatestSubmissionsByFacility' AS view, (SELECT count(*) FROM (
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
           ORDER BY ValidationDate DESC NULLS LAST, ReceiptDate DESC NULLS LAST, SubmissionID DESC) AS rn FROM sub)
SELECT SubmissionID, EPAFacilityID, FacCompany1, FacCompany2, FacOperator, FacLat, FacLng, ValidationDate,
       ReceiptDate, DeregDate, DeregEffDate, NAICSCodes, Chemicals, NumAccidents, LatestAccidentDate, AccidentChemicals
FROM ranked WHERE rn = 1
)) AS rows
UNION ALL
SELECT 'Facilities' AS view, (SELECT count(*) FROM (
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
)) AS rows
