WITH filings AS (
    SELECT FacilityID, EPAFacilityID, substr(CompletionCheckDate, 1, 10) AS v, substr(ReceiptDate, 1, 10) AS r,
           CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(ReceiptDate, 1, 10) AS DATE) END AS received
    FROM raw_filings WHERE EPAFacilityID IS NOT NULL
), reports AS (
    SELECT a.AccidentHistoryID, f.EPAFacilityID, substr(a.AccidentDate, 1, 10) AS d
    FROM raw_accidents a JOIN filings f USING (FacilityID) WHERE a.AccidentDate IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY f.EPAFacilityID, substr(a.AccidentDate, 1, 10) ORDER BY f.v DESC NULLS LAST, f.r DESC NULLS LAST, f.FacilityID DESC) = 1
), plans AS (
    SELECT p.AccidentHistoryID, p.EPAFacilityID, p.d, f.FacilityID AS plan
    FROM reports p JOIN filings f ON f.EPAFacilityID = p.EPAFacilityID AND f.received > DATE '1900-01-01' AND f.received <= TRY_CAST(p.d AS DATE)
    WHERE regexp_matches(p.d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    QUALIFY row_number() OVER (PARTITION BY p.AccidentHistoryID ORDER BY f.v DESC NULLS LAST, f.r DESC NULLS LAST, f.FacilityID DESC) = 1
)
SELECT p.AccidentHistoryID, c.ChemicalID, p.EPAFacilityID, p.d AS AccidentDate, p.plan AS SubmissionID, k.ChemicalName,
       sum(c.QuantityReleased) FILTER (WHERE isfinite(c.QuantityReleased)) AS quantity
FROM plans p JOIN raw_accident_chemicals c USING (AccidentHistoryID) JOIN lkp_chemicals k ON k.ChemicalID = c.ChemicalID AND k.ChemicalID <> 0
WHERE NOT EXISTS (SELECT 1 FROM raw_processes q JOIN raw_process_chemicals h USING (ProcessID) WHERE q.FacilityID = p.plan AND h.ChemicalID = c.ChemicalID)
GROUP BY ALL
