WITH old_filings AS (SELECT * FROM raw_filings WHERE ReceiptDate < '2024-01-01'),
old_accidents AS (SELECT * FROM raw_accidents WHERE FacilityID IN (SELECT FacilityID FROM old_filings)),
old_entries AS (SELECT a.AccidentHistoryID, a.FacilityID, f.EPAFacilityID, substr(a.AccidentDate, 1, 10) AS ad,
       substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
       FROM old_accidents a JOIN old_filings f ON f.FacilityID = a.FacilityID
       WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
kept AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
         ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM old_entries) WHERE rk = 1)
SELECT 'facilities' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT EPAFacilityID FROM old_filings)) AS rows
UNION ALL SELECT 'submissions', (SELECT count(*) FROM old_filings)
UNION ALL SELECT 'accidents', (SELECT count(*) FROM kept)
UNION ALL SELECT 'accidents-with-duplicates', (SELECT count(*) FROM old_accidents)
UNION ALL SELECT 'naics-codes', (SELECT count(*) FROM lkp_naics_prior)
