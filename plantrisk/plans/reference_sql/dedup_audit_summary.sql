WITH r AS (
  SELECT a.*, f.EPAFacilityID, f.FacilityState, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
s AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM r) WHERE rk = 1),
e AS (SELECT (f.FacilityID IS NULL OR f.EPAFacilityID IS NULL OR a.AccidentDate IS NULL) AS nokey
      FROM raw_accidents a LEFT JOIN raw_filings f ON f.FacilityID = a.FacilityID)
SELECT count(*) AS entries, CAST(sum(CAST(nokey AS INTEGER)) AS BIGINT) AS no_key,
       CAST(count(*) - sum(CAST(nokey AS INTEGER)) - (SELECT count(*) FROM s) AS BIGINT) AS superseded,
       (SELECT count(*) FROM s) AS kept
FROM e
