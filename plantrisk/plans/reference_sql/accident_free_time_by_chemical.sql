WITH filings AS (
    SELECT FacilityID, EPAFacilityID,
           CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(nullif(substr(ReceiptDate, 1, 10), '1900-01-01') AS DATE) END AS d
    FROM raw_filings WHERE EPAFacilityID IS NOT NULL
), periods AS (
    SELECT EPAFacilityID, min(d) AS s, max(d) AS e FROM filings WHERE d IS NOT NULL GROUP BY 1
), firsts AS (
    SELECT p.EPAFacilityID, p.s, p.e, min(f.FacilityID) AS filing FROM periods p JOIN filings f ON f.EPAFacilityID = p.EPAFacilityID AND f.d = p.s GROUP BY ALL
), accidents AS (
    SELECT f.EPAFacilityID, TRY_CAST(nullif(substr(a.AccidentDate, 1, 10), '1900-01-01') AS DATE) AS a
    FROM raw_accidents a JOIN filings f USING (FacilityID) WHERE regexp_matches(substr(a.AccidentDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), times AS (
    SELECT p.EPAFacilityID, p.filing, coalesce(min(x.a), p.e) - p.s AS days, min(x.a) IS NOT NULL AS event
    FROM firsts p LEFT JOIN accidents x ON x.EPAFacilityID = p.EPAFacilityID AND x.a BETWEEN p.s AND p.e GROUP BY p.EPAFacilityID, p.filing, p.s, p.e
), holders AS (
    SELECT DISTINCT c.ChemicalID, t.EPAFacilityID, t.days, t.event
    FROM times t JOIN raw_processes q ON q.FacilityID = t.filing JOIN raw_process_chemicals c USING (ProcessID) JOIN lkp_chemicals k ON k.ChemicalID = c.ChemicalID AND k.ChemicalID <> 0
), steps AS (
    SELECT x.ChemicalID, x.days, (SELECT count(*) FROM holders h WHERE h.ChemicalID = x.ChemicalID AND h.days >= x.days) AS at_risk, count(*) AS accidents
    FROM holders x WHERE event GROUP BY 1, 2
)
SELECT ChemicalID, CAST(days AS INT) AS days, at_risk, accidents,
       list_product(list(1 - accidents / at_risk) OVER (PARTITION BY ChemicalID ORDER BY days)) AS survival
FROM steps
