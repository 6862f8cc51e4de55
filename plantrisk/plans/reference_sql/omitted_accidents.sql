WITH f AS (SELECT FacilityID, EPAFacilityID, CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END AS received
           FROM raw_filings WHERE EPAFacilityID IS NOT NULL),
a AS (SELECT DISTINCT FacilityID, CASE WHEN regexp_matches(substr(AccidentDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(AccidentDate, 1, 10), '%Y-%m-%d') AS DATE) END AS ad FROM raw_accidents),
first_report AS (SELECT f.EPAFacilityID, a.ad, min(f.received) AS first_reported
                 FROM a JOIN f ON f.FacilityID = a.FacilityID WHERE f.received >= a.ad GROUP BY 1, 2)
SELECT r.EPAFacilityID, strftime(r.ad, '%Y-%m-%d') AS AccidentDate, f.FacilityID AS SubmissionID,
       strftime(r.first_reported, '%Y-%m-%d') AS first_reported, strftime(f.received, '%Y-%m-%d') AS ReceiptDate,
       (SELECT strftime(arg_min(n.ad, abs(date_diff('day', r.ad, n.ad)) * 2 + CAST(n.ad > r.ad AS INTEGER)), '%Y-%m-%d')
        FROM a n WHERE n.FacilityID = f.FacilityID AND n.ad IS NOT NULL) AS nearest_reported
FROM first_report r JOIN f ON f.EPAFacilityID = r.EPAFacilityID AND f.received > r.first_reported
     AND f.received <= r.ad + INTERVAL 5 YEAR
WHERE NOT EXISTS (SELECT 1 FROM a x WHERE x.FacilityID = f.FacilityID AND x.ad = r.ad)
