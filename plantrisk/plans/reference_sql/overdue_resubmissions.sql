WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EPAFacilityID
        ORDER BY substr(CompletionCheckDate, 1, 10) DESC NULLS LAST, substr(ReceiptDate, 1, 10) DESC NULLS LAST, FacilityID DESC) AS rn,
        count(*) OVER (PARTITION BY EPAFacilityID) AS n FROM raw_filings) WHERE rn = 1 AND EPAFacilityID IS NOT NULL),
x AS (SELECT *, (CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS d FROM lf WHERE DeRegistrationDate IS NULL)
SELECT EPAFacilityID, FacilityID AS latest_submission_id, substr(ReceiptDate, 1, 10) AS latest_receipt,
       strftime(d + INTERVAL 5 YEAR, '%Y-%m-%d') AS due_date
FROM x WHERE d IS NOT NULL AND d + INTERVAL 5 YEAR < DATE '2025-03-31'
