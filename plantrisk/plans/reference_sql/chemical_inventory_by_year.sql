WITH ends AS (SELECT CAST(y AS VARCHAR) AS year, make_date(y, 12, 31) AS last_day FROM range(1999, 2025) t(y)),
f AS (SELECT *, CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END AS received
      FROM raw_filings WHERE EPAFacilityID IS NOT NULL),
in_force AS (SELECT * FROM (
  SELECT e.year, e.last_day, f.*, row_number() OVER (PARTITION BY e.year, f.EPAFacilityID
         ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn
  FROM ends e JOIN f ON f.received <= e.last_day)
  WHERE rn = 1 AND (DeRegistrationDate IS NULL OR substr(DeRegistrationDate, 1, 10) > CAST(last_day AS VARCHAR)))
SELECT i.year, c.ChemicalID, lk.ChemicalName, count(DISTINCT i.EPAFacilityID) AS facilities,
       sum(CASE WHEN isfinite(c.Quantity) THEN c.Quantity END) AS total_quantity
FROM in_force i JOIN raw_processes p ON p.FacilityID = i.FacilityID JOIN raw_process_chemicals c ON c.ProcessID = p.ProcessID
JOIN lkp_chemicals lk ON lk.ChemicalID = c.ChemicalID WHERE c.ChemicalID <> 0 GROUP BY 1, 2, 3
