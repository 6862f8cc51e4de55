WITH r AS (
  SELECT a.*, f.EPAFacilityID, f.FacilityState, substr(a.AccidentDate, 1, 10) AS ad,
         substr(f.CompletionCheckDate, 1, 10) AS vd, substr(f.ReceiptDate, 1, 10) AS rd
  FROM raw_accidents a JOIN raw_filings f ON f.FacilityID = a.FacilityID
  WHERE f.EPAFacilityID IS NOT NULL AND a.AccidentDate IS NOT NULL),
s AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EPAFacilityID, ad
        ORDER BY vd DESC NULLS LAST, rd DESC NULLS LAST, FacilityID DESC) AS rk FROM r) WHERE rk = 1)
SELECT FacilityState AS State, count(*) AS accidents, CAST(sum(DeathsWorkers) AS BIGINT) AS DeathsWorkers, CAST(sum(DeathsPublic) AS BIGINT) AS DeathsPublic,
       CAST(sum(InjuriesWorkers) AS BIGINT) AS InjuriesWorkers, CAST(sum(InjuriesPublic) AS BIGINT) AS InjuriesPublic,
       CAST(sum(Evacuated) AS BIGINT) AS Evacuated, sum(OnsitePropertyDamage) AS OnsitePropertyDamage FROM s GROUP BY 1
