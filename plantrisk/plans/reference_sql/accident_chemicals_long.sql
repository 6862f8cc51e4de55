WITH r AS (
  SELECT a.*, f.EPAFacilityID, f.FacilityState, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
s AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM r) WHERE rk = 1)
SELECT c.AccidentChemicalID, c.AccidentHistoryID, s.EPAFacilityID, s.ad AS AccidentDate, c.ChemicalID,
       lk.ChemicalName, c.QuantityReleased
FROM raw_accident_chemicals c JOIN s ON s.AccidentHistoryID = c.AccidentHistoryID
LEFT JOIN lkp_chemicals lk ON lk.ChemicalID = c.ChemicalID
