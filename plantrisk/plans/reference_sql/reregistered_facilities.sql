WITH f AS (SELECT EPAFacilityID, (CASE WHEN regexp_matches(substr(DeRegistrationDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(DeRegistrationDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS dd, (CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS rd
      FROM raw_filings WHERE EPAFacilityID IS NOT NULL),
fd AS (SELECT EPAFacilityID, min(dd) AS first FROM f GROUP BY 1 HAVING min(dd) IS NOT NULL)
SELECT f.EPAFacilityID, strftime(fd.first, '%Y-%m-%d') AS first_dereg_date, count(*) AS later_filings,
       strftime(max(f.rd), '%Y-%m-%d') AS last_receipt
FROM f JOIN fd ON fd.EPAFacilityID = f.EPAFacilityID WHERE f.rd > fd.first GROUP BY f.EPAFacilityID, fd.first
