SELECT CASE WHEN (CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END) IS NOT NULL THEN substr(ReceiptDate, 1, 4) END AS year,
       SubmissionType, count(*) AS filings, count(DISTINCT EPAFacilityID) AS facilities
FROM raw_filings GROUP BY 1, 2
