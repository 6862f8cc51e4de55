WITH r AS (
  SELECT a.*, f.EPAFacilityID, f.FacilityState, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
g AS (SELECT EPAFacilityID, ad, count(*) AS reports, count(DISTINCT FacilityID) AS filings,
             min(FacilityID) AS first_submission_id FROM r GROUP BY 1, 2),
w AS (SELECT EPAFacilityID, ad, FacilityID FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rn FROM r) WHERE rn = 1),
k AS (SELECT EPAFacilityID, ad, FacilityID, count(*) AS kept FROM r GROUP BY 1, 2, 3)
SELECT g.EPAFacilityID, g.ad AS AccidentDate, g.reports, g.filings, g.first_submission_id,
       w.FacilityID AS winner_submission_id, k.kept AS kept_reports
FROM g JOIN w ON w.EPAFacilityID = g.EPAFacilityID AND w.ad = g.ad
JOIN k ON k.EPAFacilityID = w.EPAFacilityID AND k.ad = w.ad AND k.FacilityID = w.FacilityID
