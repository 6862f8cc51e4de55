WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL)
SELECT c.ChemicalID, lk.ChemicalName, count(DISTINCT lf.EPAFacilityID) AS facilities,
       max(CASE WHEN isfinite(c.Quantity) THEN c.Quantity END) AS max_quantity
FROM lf JOIN raw_processes p ON p.FacilityID = lf.FacilityID JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID
JOIN lkp_chemicals lk ON lk.ChemicalID = c.ChemicalID WHERE c.ChemicalID <> 0 GROUP BY 1, 2
