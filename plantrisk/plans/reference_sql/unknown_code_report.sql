SELECT 'reason' AS kind, RMPSubmissionReasonCode AS code, count(*) AS occurrences FROM raw_filings
WHERE RMPSubmissionReasonCode IS NOT NULL AND RMPSubmissionReasonCode NOT IN (SELECT LookupCode FROM lkp_reasons) GROUP BY 2
UNION ALL
SELECT 'naics', NAICSCode, count(*) FROM raw_process_naics
WHERE NAICSCode IS NOT NULL AND NAICSCode NOT IN (SELECT NAICS_CODE FROM lkp_naics) GROUP BY 2
UNION ALL
SELECT 'chemical', CAST(ChemicalID AS VARCHAR), count(*) FROM
  (SELECT ChemicalID FROM raw_process_chemicals UNION ALL SELECT ChemicalID FROM raw_accident_chemicals)
WHERE ChemicalID IS NOT NULL AND ChemicalID NOT IN (SELECT ChemicalID FROM lkp_chemicals) GROUP BY 2
