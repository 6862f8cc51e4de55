WITH r AS (
  SELECT a.AccidentHistoryID, f.EPAFacilityID, rank() OVER (PARTITION BY f.EPAFacilityID, substr(a.AccidentDate, 1, 10)
         ORDER BY substr(f.CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(f.ReceiptDate, 1, 10) DESC NULLS LAST, f.FacilityID DESC) AS rk
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID WHERE a.AccidentDate IS NOT NULL),
x AS (SELECT EPAFacilityID, count(*) AS n FROM r WHERE rk = 1 AND EPAFacilityID IS NOT NULL GROUP BY 1),
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL),
listed AS (SELECT DISTINCT substr(n.NAICSCode, 1, 2) AS sector, lf.EPAFacilityID
           FROM lf JOIN raw_processes p ON p.FacilityID = lf.FacilityID JOIN raw_process_naics n ON n.ProcessID = p.ProcessID
           WHERE n.NAICSCode IS NOT NULL)
SELECT l.sector, d.NAICS_DESCRIPTION AS description, count(*) AS facilities, CAST(coalesce(sum(x.n), 0) AS BIGINT) AS accidents
FROM listed l LEFT JOIN x ON x.EPAFacilityID = l.EPAFacilityID LEFT JOIN lkp_naics d ON d.NAICS_CODE = l.sector GROUP BY 1, 2
