SELECT 'lkp_chemicals' AS "table", 'duplicate_key' AS rule, count(*) AS rows FROM lkp_chemicals
  WHERE ChemicalID IN (SELECT ChemicalID FROM lkp_chemicals GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'lkp_reasons', 'duplicate_key', count(*) FROM lkp_reasons
  WHERE LookupCode IN (SELECT LookupCode FROM lkp_reasons GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'lkp_naics', 'duplicate_key', count(*) FROM lkp_naics
  WHERE NAICS_CODE IN (SELECT NAICS_CODE FROM lkp_naics GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'raw_filings', 'duplicate_key', count(*) FROM raw_filings
  WHERE FacilityID IN (SELECT FacilityID FROM raw_filings GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'raw_filings', 'null_facility', count(*) FROM raw_filings WHERE EPAFacilityID IS NULL
UNION ALL SELECT 'raw_filings', 'unknown_reason', count(*) FROM raw_filings
  WHERE RMPSubmissionReasonCode IS NOT NULL AND RMPSubmissionReasonCode NOT IN (SELECT LookupCode FROM lkp_reasons)
UNION ALL SELECT 'raw_processes', 'orphan', count(*) FROM raw_processes
  WHERE FacilityID IS NULL OR FacilityID NOT IN (SELECT FacilityID FROM raw_filings)
UNION ALL SELECT 'raw_accidents', 'orphan', count(*) FROM raw_accidents
  WHERE FacilityID IS NULL OR FacilityID NOT IN (SELECT FacilityID FROM raw_filings)
UNION ALL SELECT 'raw_accidents', 'null_date', count(*) FROM raw_accidents WHERE AccidentDate IS NULL
UNION ALL SELECT 'raw_process_chemicals', 'orphan', count(*) FROM raw_process_chemicals
  WHERE ProcessID IS NULL OR ProcessID NOT IN (SELECT ProcessID FROM raw_processes)
UNION ALL SELECT 'raw_process_chemicals', 'unknown_chemical', count(*) FROM raw_process_chemicals
  WHERE ChemicalID IS NOT NULL AND ChemicalID NOT IN (SELECT ChemicalID FROM lkp_chemicals)
UNION ALL SELECT 'raw_process_chemicals', 'unusable_quantity', count(*) FROM raw_process_chemicals WHERE (Quantity IS NULL OR isnan(Quantity) OR isinf(Quantity) OR Quantity >= 9223372036854775808.0 OR Quantity < -9223372036854775808.0)
UNION ALL SELECT 'raw_accident_chemicals', 'orphan', count(*) FROM raw_accident_chemicals
  WHERE AccidentHistoryID IS NULL OR AccidentHistoryID NOT IN (SELECT AccidentHistoryID FROM raw_accidents)
UNION ALL SELECT 'raw_accident_chemicals', 'unknown_chemical', count(*) FROM raw_accident_chemicals
  WHERE ChemicalID IS NOT NULL AND ChemicalID NOT IN (SELECT ChemicalID FROM lkp_chemicals)
UNION ALL SELECT 'raw_accident_chemicals', 'unusable_quantity', count(*) FROM raw_accident_chemicals WHERE (QuantityReleased IS NULL OR isnan(QuantityReleased) OR isinf(QuantityReleased) OR QuantityReleased >= 9223372036854775808.0 OR QuantityReleased < -9223372036854775808.0)
UNION ALL SELECT 'raw_process_naics', 'orphan', count(*) FROM raw_process_naics
  WHERE ProcessID IS NULL OR ProcessID NOT IN (SELECT ProcessID FROM raw_processes)
UNION ALL SELECT 'raw_process_naics', 'unknown_code', count(*) FROM raw_process_naics
  WHERE NAICSCode IS NOT NULL AND NAICSCode NOT IN (SELECT NAICS_CODE FROM lkp_naics)
