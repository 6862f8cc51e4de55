WITH r AS (
  SELECT a.*, f.EPAFacilityID, f.FacilityState, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
s AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM r) WHERE rk = 1), lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL),
x AS (SELECT EPAFacilityID, count(*) AS accidents, max(ad) AS last_accident_date,
      CAST(sum(coalesce(DeathsWorkers, 0) + coalesce(DeathsPublicResponders, 0) + coalesce(DeathsPublic, 0)
               + coalesce(OffsiteDeaths, 0)) AS BIGINT) AS deaths FROM s GROUP BY 1)
SELECT lf.EPAFacilityID, lf.FacilityName AS Name, lf.FacilityState AS State, lf.n AS filings,
       CAST(lf.DeRegistrationDate IS NULL AS INTEGER) AS registered, coalesce(x.accidents, 0) AS accidents,
       x.last_accident_date, coalesce(x.deaths, 0) AS deaths
FROM lf LEFT JOIN x ON x.EPAFacilityID = lf.EPAFacilityID
